"""Typing price lines into bars.

Every data line (line_no > 1) of a price file is split at commas and its
fields are taken by the positions its file's header gives. The header side
has one row per file and is broadcast when the counted file listing bounds
it; beyond that it is a shuffle join, which adaptive execution splits when
one file holds a large share of the lines.

The same parse feeds three consumers:

* `ingest_bars` -- typed bars; unusable headers or field text stop the job
  with an error naming the file;
* `quarantine_lines` -- the lines that cannot be typed, with the reason;
* `clean_bars` -- the bars of every line that is not quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import (
    date_valid,
    decimal_valid,
    field_at,
    integer_valid,
    parse_date,
    parse_double,
    parse_long,
)
from ..schema import BAR_VALUE_COLUMNS, INGEST_COLUMNS, PRICE_COLUMNS
from ..session import broadcast_if_bounded, broadcast_limit_bytes, cut_lineage, spread_small_scan
from .files import folders_without_price_files, raise_problems
from .headers import file_headers, header_problems
from .tables import Deliveries

# Estimated bytes of one broadcast header row (ids, ticker, seven positions).
HEADER_ROW_BYTES = 160


def parse_lines(tables: Deliveries, headers: DataFrame | None = None) -> DataFrame:
    """Every data line of every price file, typed, with a `reason` column.

    `reason` is NULL for a line that types cleanly, 'header' when its file's
    header is unusable and 'value' when a non-empty field is not valid text
    for its column. Typed columns are NULL where the text is empty or invalid.
    """
    if headers is None:
        headers = file_headers(tables)
    spark = tables.lines.sparkSession
    side = headers.select(
        "drop_id", "file_name", "symbol", "ok", *[f"pos_{c}" for c in BAR_VALUE_COLUMNS]
    )
    side = broadcast_if_bounded(side, tables.files.count(), HEADER_ROW_BYTES, broadcast_limit_bytes(spark))
    data = spread_small_scan(
        tables.lines.where(F.col("line_no") > 1).select("drop_id", "file_name", "line_no", "line")
    )
    joined = data.join(side, ["drop_id", "file_name"])

    # Stage 1: each line is split once. The generator keeps the extracted texts apart from
    # what is computed of them: Spark moves no filter below it, so a check that stops the
    # job reads a column instead of splitting the line again for every field it looks at.
    texts = (
        joined.withColumn("_f", F.split("line", ",", -1))
        .select(
            "drop_id",
            "file_name",
            "line_no",
            "line",
            "symbol",
            "ok",
            F.struct(*[field_at("_f", F.col(f"pos_{c}")).alias(c) for c in BAR_VALUE_COLUMNS]).alias("_t"),
        )
        .select("drop_id", "file_name", "line_no", "line", "symbol", "ok", F.inline(F.array("_t")))
    )

    # Stage 2: validity and typed values from the extracted texts.
    valid = date_valid(F.col("date"))
    for c in PRICE_COLUMNS:
        valid = valid & decimal_valid(F.col(c))
    valid = valid & integer_valid(F.col("volume"))
    reason = (
        F.when(~F.col("ok"), F.lit("header"))
        .when(~valid, F.lit("value"))
        .otherwise(F.lit(None).cast("string"))
    )
    typed = {"date": parse_date(F.col("date")), "volume": parse_long(F.col("volume"))}
    for c in PRICE_COLUMNS:
        typed[c] = parse_double(F.col(c))
    return texts.select(
        "drop_id",
        "file_name",
        "line_no",
        "line",
        "symbol",
        *[typed[c].alias(c) for c in BAR_VALUE_COLUMNS],
        reason.alias("reason"),
    )


def require_ingestable(tables: Deliveries, headers: DataFrame | None = None) -> None:
    """One small job: every delivery holds a price file and every header is usable.

    Reads only the file listing and the header lines; raises naming the
    offending folders and files.
    """
    if headers is None:
        headers = file_headers(tables)
    problems = folders_without_price_files(tables).unionByName(header_problems(headers))
    raise_problems(problems, "price file check failed")


def fail_on_bad_text(parsed: DataFrame) -> DataFrame:
    """Turn a quarantine reason into a task error that names the file and line.

    The check is a row filter, so it runs whichever columns are read later.
    """
    message = F.concat(
        F.lit("unparsable field text in price file "),
        F.col("file_name"),
        F.lit(" (delivery "),
        F.col("drop_id").cast("string"),
        F.lit(") line "),
        F.col("line_no").cast("string"),
        F.lit(": "),
        F.col("line"),
    )
    return parsed.where(F.when(F.col("reason").isNull(), True).otherwise(F.raise_error(message).cast("boolean")))


def checked_headers(tables: Deliveries) -> DataFrame:
    """The per-file header table, materialised once and checked.

    One pass over the header lines; the result (one small row per file) is
    checkpointed so the checks, a validation pass and the ingest itself
    reuse it instead of scanning the header lines again.
    """
    headers = cut_lineage(file_headers(tables), "headers")
    require_ingestable(tables, headers)
    return headers


def ingest_bars(tables: Deliveries, validate: bool = True, headers: DataFrame | None = None) -> DataFrame:
    """Bars of every price file of every delivery, tagged with the file's ticker.

    With `validate` (the default) the job first checks, with one small job
    over the file listing and the header lines, that every delivery holds a
    price file and every header maps the seven standard columns exactly
    once; it raises an error naming the offending folders or files. Field
    text that cannot be typed raises while the bars are computed. `headers`
    may pass a header table already built by `checked_headers`.
    """
    if headers is None:
        headers = checked_headers(tables) if validate else file_headers(tables)
    parsed = parse_lines(tables, headers)
    return fail_on_bad_text(parsed).select(*INGEST_COLUMNS)


def quarantine_lines(tables: Deliveries) -> DataFrame:
    """Data lines that cannot be typed, with reason 'header' or 'value'."""
    return (
        parse_lines(tables)
        .where(F.col("reason").isNotNull())
        .select("drop_id", "file_name", "line_no", "line", "reason")
    )


def clean_bars(tables: Deliveries) -> DataFrame:
    """Bars of the lines that type cleanly; quarantined lines are left out."""
    return parse_lines(tables).where(F.col("reason").isNull()).select(*INGEST_COLUMNS)


def count_ingest(tables: Deliveries, headers: DataFrame | None = None) -> tuple[int, int]:
    """(data rows, rows with unusable text) in one pass over the price lines."""
    parsed = parse_lines(tables, headers)
    row = parsed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("bad"),
    ).first()
    return int(row["rows"]), int(row["bad"])


def first_bad_lines(tables: Deliveries, headers: DataFrame | None = None, limit: int = 5) -> list:
    bad = parse_lines(tables, headers).where(F.col("reason").isNotNull())
    return bad.orderBy("drop_id", "file_name", "line_no").limit(limit).collect()
