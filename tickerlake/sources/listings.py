"""The symbol listings: checking, projecting and typing.

A listings file is read with its header and every field as text. Only the
symbol is required; the other known columns are kept when present, in a
fixed order, and unknown ones are dropped. The join symbol is upper-cased
but never trimmed, so 'ABC ' does not list ABC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import LISTING_COLUMNS, LISTING_FILE_HEADERS


def check_listings(raw: DataFrame) -> None:
    """Reject listings without a symbol column or without any data row."""
    if "symbol" not in raw.columns:
        raise RuntimeError("listings have no Symbol column, which the symbol join needs")
    if raw.isEmpty():
        raise RuntimeError("listings have no data rows")


def ingest_listings(raw: DataFrame, validate: bool = True) -> DataFrame:
    """Known listing columns in fixed order, symbol upper-cased, lot size as double.

    `raw` carries the raw column names of the listings table (`symbol`,
    `etf`, `round_lot_size`, ...), every field as text, as produced by
    `read_listings_file` or stored in the listings table.
    """
    if validate:
        check_listings(raw)
    present = set(raw.columns)
    cols = []
    for source, target in LISTING_COLUMNS.items():
        if source not in present:
            continue
        c = F.col(source)
        if target == "symbol":
            c = F.upper(c)
        elif target == "round_lot_size":
            c = c.cast("double")
        cols.append(c.alias(target))
    return raw.select(*cols)


def read_listings_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a listings CSV file (header row, quoted fields) with every field as text.

    Header names are matched exactly; 'Symbol' must be present. Columns are
    renamed to the raw names of the listings table and unknown ones dropped.
    Fields are not trimmed and an empty field is NULL.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    if "Symbol" not in df.columns:
        raise RuntimeError(f"listings file {path} has no column spelled exactly Symbol")
    return df.select(
        *[F.col(f"`{h}`").alias(name) for h, name in LISTING_FILE_HEADERS.items() if h in df.columns]
    )
