"""Price file headers: mapping, checks and the variants in use.

Each price file is read by its own header. Only line 1 of every file is
needed here, so the scan of `price_lines` carries the pushed-down filter
`line_no = 1` and the result has one row per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import (
    extra_fields,
    header_fields,
    header_ok,
    mapped_header,
    missing_columns,
    repeated_columns,
    standard_counts,
    standard_positions,
)
from ..schema import BAR_VALUE_COLUMNS
from .files import price_files, raise_problems
from .tables import Deliveries


def file_headers(tables: Deliveries) -> DataFrame:
    """One row per price file (zero-byte ones included) with its parsed header.

    Columns: drop_id, file_name, symbol, header, fields, `n_<column>` (how
    many fields map to each standard column), ok, and `pos_<column>`, the
    1-based field position of each standard column (NULL unless ok).
    """
    first = tables.lines.where(F.col("line_no") == 1).select(
        "drop_id", "file_name", F.col("line").alias("header")
    )
    h = (
        price_files(tables.files)
        .select("drop_id", "file_name", "symbol")
        .join(first, ["drop_id", "file_name"], "left")
        .withColumn("fields", header_fields("header"))
    )
    counts = standard_counts("fields")
    h = h.select("*", *[counts[c].alias(f"n_{c}") for c in BAR_VALUE_COLUMNS])
    ok = header_ok({c: F.col(f"n_{c}") for c in BAR_VALUE_COLUMNS})
    pos = standard_positions("fields")
    return h.select(
        "*",
        ok.alias("ok"),
        *[F.when(ok, pos[c]).alias(f"pos_{c}") for c in BAR_VALUE_COLUMNS],
    )


def header_checks(headers: DataFrame) -> DataFrame:
    """Per price file: standard columns missing or repeated, extra fields, ok."""
    counts = {c: F.col(f"n_{c}") for c in BAR_VALUE_COLUMNS}
    return headers.select(
        "drop_id",
        "file_name",
        missing_columns(counts).alias("missing"),
        repeated_columns(counts).alias("repeated"),
        extra_fields("fields").alias("extra"),
        F.col("ok"),
    )


def check_bar_headers(tables: Deliveries) -> DataFrame:
    return header_checks(file_headers(tables))


def header_problems(headers: DataFrame) -> DataFrame:
    """One text row per price file whose header is unusable: name, delivery and why."""
    counts = {c: F.col(f"n_{c}") for c in BAR_VALUE_COLUMNS}
    why = F.concat_ws(
        "; ",
        F.when(F.size(missing_columns(counts)) > 0, F.concat(F.lit("missing "), F.array_join(missing_columns(counts), ", "))),
        F.when(F.size(repeated_columns(counts)) > 0, F.concat(F.lit("repeated "), F.array_join(repeated_columns(counts), ", "))),
    )
    return headers.where(~F.col("ok")).select(
        F.concat(
            F.lit("price file "), F.col("file_name"), F.lit(" (delivery "), F.col("drop_id").cast("string"),
            F.lit(") header: "), why,
        ).alias("problem")
    )


def require_valid_headers(headers: DataFrame) -> None:
    """Stop with an error naming each price file whose header is unusable."""
    raise_problems(header_problems(headers), "price file header check failed")


def header_variants(tables: Deliveries) -> DataFrame:
    """One row per distinct header text with its mapping, validity and usage.

    Line counts are aggregated per file first (a partial aggregate over
    `drop_id`, `file_name`, `line_no` only), then joined to the one-row-per-file
    headers, so no line text is shuffled.
    """
    headers = file_headers(tables).where(F.col("header").isNotNull())
    per_file = (
        tables.lines.where(F.col("line_no") > 1)
        .groupBy("drop_id", "file_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        headers.join(per_file, ["drop_id", "file_name"], "left")
        .groupBy("header")
        .agg(
            F.first(mapped_header("fields")).alias("mapped"),
            F.first("ok").alias("valid"),
            F.count(F.lit(1)).alias("files"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("data_lines"),
        )
    )
