"""Readers for the raw delivery tables.

A delivery is a vendor folder of per-ticker CSV files. The raw tables hold
that input exactly as a job finds it: `deliveries` (one row per folder),
`price_files` (the folder listings), `price_lines` (the text of every line
of every file) and `listings` (the symbol listings file with every field as
text). All four are Parquet, so filters on `drop_id`, `file_name` and
`line_no` reach the scan and only the needed columns are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column types of the raw tables, given to the reader so that no schema
# inference job runs; delivery and file times are wall-clock timestamps.
RAW_SCHEMAS = {
    "deliveries": T.StructType(
        [
            T.StructField("drop_id", T.LongType()),
            T.StructField("drop_date", T.DateType()),
            T.StructField("folder", T.StringType()),
            T.StructField("arrived_at", T.TimestampNTZType()),
        ]
    ),
    "price_files": T.StructType(
        [
            T.StructField("drop_id", T.LongType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("byte_size", T.LongType()),
            T.StructField("modified_at", T.TimestampNTZType()),
        ]
    ),
    "price_lines": T.StructType(
        [
            T.StructField("drop_id", T.LongType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    "listings": T.StructType(
        [
            T.StructField(c, T.StringType())
            for c in (
                "symbol",
                "nasdaq_traded",
                "security_name",
                "listing_exchange",
                "market_category",
                "etf",
                "round_lot_size",
                "test_issue",
                "financial_status",
                "cqs_symbol",
                "nasdaq_symbol",
                "nextshares",
            )
        ]
    ),
}


@dataclass(frozen=True)
class Deliveries:
    """The three delivery tables, read lazily."""

    deliveries: DataFrame
    files: DataFrame
    lines: DataFrame

    def only(self, drop_ids) -> "Deliveries":
        """The same tables restricted to some deliveries (filter pushed to the scans)."""
        ids = list(drop_ids)
        return Deliveries(
            self.deliveries.where(self.deliveries.drop_id.isin(ids)),
            self.files.where(self.files.drop_id.isin(ids)),
            self.lines.where(self.lines.drop_id.isin(ids)),
        )

    def without(self, drop_ids) -> "Deliveries":
        ids = list(drop_ids)
        return Deliveries(
            self.deliveries.where(~self.deliveries.drop_id.isin(ids)),
            self.files.where(~self.files.drop_id.isin(ids)),
            self.lines.where(~self.lines.drop_id.isin(ids)),
        )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """`<folder>/<name>.parquet`, with the known schema when `name` is a raw table."""
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_deliveries(spark: SparkSession, folder: str) -> Deliveries:
    """The delivery tables stored as `<folder>/<table>.parquet`."""
    return Deliveries(
        read_table(spark, folder, "deliveries"),
        read_table(spark, folder, "price_files"),
        read_table(spark, folder, "price_lines"),
    )


def read_raw_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The listings table: one row per line of the listings file, all text.

    Read with the columns it really has, so that a missing one is noticed.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/listings.parquet")
