"""The daily batch job and its incremental variants.

The job reads every delivery's price files and the listings, validates
them, merges deliveries into one series per ticker, adds indicators,
attaches listings, publishes the result partitioned by ticker and reports
from what was published.

Order of work, chosen so that a failure never touches earlier output:

1. listings check (symbol column, at least one row) -- one small job;
2. every delivery holds a price file and every header is usable -- jobs
   over the file listing and the header lines only;
3. a count of the data lines, which reads no text; without any the run stops;
4. the single write job: typing, merge, indicators, listing join, partitioned
   write. Text that cannot be typed fails it. Spark puts the new partitions in
   place only after every task has succeeded, and then the tickers that are gone
   are moved aside;
5. reports and counts are read back from the written output, so the
   price lines are not scanned again.

A run stopped while the partitions are put in place leaves whole old and whole
new ones; running it again finishes the switch.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.consolidate import consolidate_bars, dated_bars_per_delivery, latest_bars
from ..operators.enrich import enrich_bars
from ..operators.indicators import extend_indicators, stored_tail
from ..functions import is_price_file, symbol_from_file_name
from ..schema import (
    CONSOLIDATED_COLUMNS,
    CONSOLIDATED_SCHEMA,
    DEFAULT_MA_WINDOWS,
    DEFAULT_VOL_WINDOW,
    LISTING_ATTRIBUTE_COLUMNS,
    enriched_schema,
    indicator_columns,
)
from ..session import broadcast_if_bounded, broadcast_limit_bytes, cut_lineage
from ..sinks.parquet import gathered, publish_partitioned, read_partitioned, read_table, replace_partitions, save_table
from ..sources.bars import checked_headers, count_ingest, first_bad_lines, ingest_bars
from ..sources.files import data_lines, price_files, raise_problems, require_price_files
from ..sources.headers import file_headers, require_valid_headers
from ..sources.listings import ingest_listings
from ..sources.tables import Deliveries
from .sql import SqlReports, sql_reports


# Rows of a table that `upsert_deliveries` keeps.
STORED_SCHEMA = T.StructType([*CONSOLIDATED_SCHEMA.fields, T.StructField("drop_date", T.DateType())])


@dataclass(frozen=True)
class DailyRun:
    """What a run published and reported."""

    output: DataFrame
    reports: SqlReports
    ingested_rows: int


def require_typed_lines(tables: Deliveries, headers: DataFrame) -> None:
    """Stop with an error that names some of the price lines with unusable field text, if there are any."""
    _, bad = count_ingest(tables, headers)
    if bad:
        shown = "; ".join(
            f"{r.file_name} (delivery {r.drop_id}) line {r.line_no}: {r.line}" for r in first_bad_lines(tables, headers)
        )
        raise RuntimeError(f"{bad} price lines hold unparsable field text, for example {shown}")


def require_data_lines(tables: Deliveries) -> int:
    """How many bars the price files hold, one a data line; none at all is an error."""
    rows = data_lines(tables).count()
    if rows == 0:
        raise RuntimeError("the enriched result has no rows; nothing is written")
    return rows


def validate_run_inputs(tables: Deliveries, raw_listings: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """All checks that must pass before anything is written.

    Returns the ingested listings, the checked per-file header table and the
    number of data rows. Raises with the offending folders, files or lines
    named.
    """
    listings = ingest_listings(raw_listings)
    headers = checked_headers(tables)
    require_typed_lines(tables, headers)
    return listings, headers, require_data_lines(tables)


def enriched_result(
    tables: Deliveries,
    listings: DataFrame,
    ma_windows: Iterable[int] = DEFAULT_MA_WINDOWS,
    vol_window: int = DEFAULT_VOL_WINDOW,
    validate: bool = True,
    headers: DataFrame | None = None,
) -> DataFrame:
    """Consolidated bars with indicators, joined to the ingested listings (lazy)."""
    bars = consolidate_bars(ingest_bars(tables, validate=validate, headers=headers), tables)
    return enrich_bars(bars, listings, ma_windows, vol_window)


def run_daily_job(
    spark: SparkSession,
    tables: Deliveries,
    raw_listings: DataFrame,
    output_path: str,
    ma_windows: Iterable[int] = DEFAULT_MA_WINDOWS,
    vol_window: int = DEFAULT_VOL_WINDOW,
) -> DailyRun:
    """Check, compute and replace the symbol-partitioned Parquet output, then report from it.

    The earlier output stays readable until the new one is written, and for good if that fails.
    """
    ma_windows = tuple(ma_windows)
    listings = ingest_listings(raw_listings)
    headers = checked_headers(tables)
    rows = require_data_lines(tables)
    enriched = enriched_result(tables, listings, ma_windows, vol_window, headers=headers)
    try:
        publish_partitioned(enriched, output_path)
    except Exception:
        # If unusable text failed the job, its lines make the better message.
        require_typed_lines(tables, headers)
        raise
    output = read_partitioned(spark, output_path, output_schema(listings, ma_windows, vol_window))
    return DailyRun(output, sql_reports(output, ma_windows, vol_window), rows)


def run_daily_table_job(
    spark: SparkSession,
    tables: Deliveries,
    raw_listings: DataFrame,
    table_name: str = "prices_enriched",
    location: str | None = None,
    ma_windows: Iterable[int] = DEFAULT_MA_WINDOWS,
    vol_window: int = DEFAULT_VOL_WINDOW,
) -> DailyRun:
    """As `run_daily_job`, publishing a symbol-partitioned catalog table instead of a folder."""
    ma_windows = tuple(ma_windows)
    listings, headers, rows = validate_run_inputs(tables, raw_listings)
    enriched = enriched_result(tables, listings, ma_windows, vol_window, headers=headers)
    save_table(enriched, table_name, location)
    output = read_table(spark, table_name, enriched.columns)
    return DailyRun(output, sql_reports(output, ma_windows, vol_window), rows)


def output_schema(listings: DataFrame, ma_windows, vol_window) -> T.StructType:
    """The enriched schema, without listing columns the listings do not carry."""
    full = enriched_schema(ma_windows, vol_window)
    absent = set(LISTING_ATTRIBUTE_COLUMNS) - set(listings.columns)
    return T.StructType([f for f in full.fields if f.name not in absent])


def _restrict_to_symbols(tables: Deliveries, symbols: DataFrame, bound: int) -> Deliveries:
    """Delivery tables cut down to the price files of some tickers (semi-joins, no collect).

    `bound` is a counted upper bound on the rows of `symbols`.
    """
    spark = tables.files.sparkSession
    side = broadcast_if_bounded(symbols, bound, 64, broadcast_limit_bytes(spark))
    files = (
        tables.files.where(is_price_file("file_name"))
        .withColumn("symbol", symbol_from_file_name("file_name"))
        .join(side, "symbol", "left_semi")
        .drop("symbol")
    )
    lines = tables.lines.join(files.select("drop_id", "file_name"), ["drop_id", "file_name"], "left_semi")
    return Deliveries(tables.deliveries, files, lines)


def delivery_named(deliveries: DataFrame, drop_id: int) -> Row:
    """The row of one delivery; an unknown one is an error."""
    found = deliveries.where(F.col("drop_id") == drop_id).first()
    if found is None:
        raise RuntimeError(f"the tables hold no delivery {drop_id}")
    return found


def ingest_touched(tables: Deliveries, drop_id: int, source: Deliveries) -> tuple[DataFrame, Deliveries]:
    """Bars that `source` holds of the tickers that a delivery of `tables` has price files for.

    Also returns the part of `source` they come from. Headers and field texts
    are checked first, so that an unusable file stops the caller before it writes.
    """
    delivery_named(tables.deliveries, drop_id)
    files = price_files(tables.only([drop_id]).files)
    part = _restrict_to_symbols(source, files.select("symbol").distinct(), files.count())
    headers = cut_lineage(file_headers(part), "headers")
    require_valid_headers(headers)
    _, bad = count_ingest(part, headers)
    if bad:
        raise RuntimeError(f"{bad} price lines of the touched tickers hold unparsable field text")
    return ingest_bars(part, headers=headers), part


def refresh_partitions(
    spark: SparkSession,
    tables: Deliveries,
    drop_id: int,
    raw_listings: DataFrame,
    output_path: str,
    ma_windows: Iterable[int] = DEFAULT_MA_WINDOWS,
    vol_window: int = DEFAULT_VOL_WINDOW,
) -> DataFrame:
    """Recompute only the tickers a delivery touches and replace just their partitions.

    `tables` hold every delivery, including `drop_id`. A ticker is touched
    when the delivery has a price file for it; its whole history is
    re-merged from all deliveries, so a late delivery loses to newer bars
    exactly as in a full run. Other partitions keep their files.
    """
    ma_windows = tuple(ma_windows)
    listings = ingest_listings(raw_listings)
    require_price_files(tables.only([drop_id]))
    touched, part = ingest_touched(tables, drop_id, tables)
    bars = consolidate_bars(touched, part)
    enriched = enrich_bars(bars, listings, ma_windows, vol_window)
    replace_partitions(enriched, output_path)
    return read_partitioned(spark, output_path, output_schema(listings, ma_windows, vol_window))


def read_consolidated(spark: SparkSession, path: str) -> DataFrame:
    """The current bars of a table that `upsert_deliveries` keeps: for each (ticker, date) the latest delivery's."""
    return latest_bars(spark.read.schema(STORED_SCHEMA).parquet(path))


def upsert_deliveries(spark: SparkSession, tables: Deliveries, drop_ids: DataFrame, stored_path: str) -> None:
    """Upsert the bars of some deliveries into a stored table, which `read_consolidated` reads.

    `drop_ids` names the deliveries (a `drop_id` column); one that `tables`
    do not hold is an error. Each delivery's price files are checked as in a
    full ingest before anything is written.

    The table keeps each delivery's own bars in a folder of its own, and the
    bars are merged when they are read. So a delivery is there whole or not
    at all, applying one again only replaces its folder with the same bars,
    and a stop at any point harms no other delivery.
    """
    ids = drop_ids.select("drop_id").distinct()
    n, low, high = ids.agg(F.count(F.lit(1)), F.min("drop_id"), F.max("drop_id")).first()
    if n == 0:
        return
    side = broadcast_if_bounded(ids, n, 16, broadcast_limit_bytes(spark))
    unknown = ids.join(tables.deliveries, "drop_id", "left_anti").select(
        F.concat(F.lit("the tables hold no delivery "), F.coalesce(F.col("drop_id").cast("string"), F.lit("NULL"))).alias("problem")
    )
    raise_problems(unknown, "delivery check failed")

    def announced(table: DataFrame) -> DataFrame:
        # The range reaches the Parquet scan, which skips the row groups of other deliveries.
        return table.where(F.col("drop_id").between(low, high)).join(side, "drop_id", "left_semi")

    batch = Deliveries(announced(tables.deliveries), announced(tables.files), announced(tables.lines))
    incoming = dated_bars_per_delivery(ingest_bars(batch), batch.deliveries)
    replace_partitions(gathered(incoming, "drop_id"), stored_path, by="drop_id")


def upsert_delivery(spark: SparkSession, stored_path: str, tables: Deliveries, drop_id: int) -> DataFrame:
    """Upsert one delivery into a stored table and return the current bars after it."""
    upsert_deliveries(spark, tables, spark.createDataFrame([(drop_id,)], "drop_id bigint"), stored_path)
    return read_consolidated(spark, stored_path)


def _indicator_schema(ma_windows, vol_window) -> T.StructType:
    base = CONSOLIDATED_SCHEMA
    extra = [T.StructField(c, T.DoubleType()) for c in indicator_columns(ma_windows, vol_window)]
    return T.StructType(list(base.fields) + extra)


def read_indicators(spark: SparkSession, path: str, ma_windows=DEFAULT_MA_WINDOWS, vol_window=DEFAULT_VOL_WINDOW) -> DataFrame:
    """Stored indicator rows (consolidated bars plus indicators), partitioned by symbol."""
    schema = _indicator_schema(tuple(ma_windows), vol_window)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def append_indicators(
    spark: SparkSession,
    stored_path: str,
    new_bars: DataFrame,
    ma_windows: Iterable[int] = DEFAULT_MA_WINDOWS,
    vol_window: int = DEFAULT_VOL_WINDOW,
) -> DataFrame:
    """Compute indicators for bars newer than each ticker's stored rows and append them.

    A bar that is not newer is an error, so repeating a call adds nothing
    twice. Only the stored tail each window needs is read back; stored rows
    are neither recomputed nor rewritten. The new rows are written to the
    shared scratch folder before the append, so the returned rows do not
    depend on re-reading the table they were appended to.
    """
    ma_windows = tuple(ma_windows)
    schema = _indicator_schema(ma_windows, vol_window)
    stored = read_indicators(spark, stored_path, ma_windows, vol_window)
    # Read once from the many files of the stored table: the check and the windows both need only the last rows.
    tail = cut_lineage(stored_tail(stored, new_bars, ma_windows, vol_window), "tail")
    last = tail.groupBy("symbol").agg(F.max("date").alias("last_date"))
    old = new_bars.join(last, "symbol").where(F.col("date").isNull() | (F.col("date") <= F.col("last_date")))
    day = F.coalesce(F.col("date").cast("string"), F.lit("without a date"))
    problem = F.concat_ws(" ", "symbol", day, F.lit("is not newer than"), F.coalesce(F.col("last_date").cast("string"), F.lit("the stored rows")))
    raise_problems(old.select(problem.alias("problem")), "bars cannot be appended")
    fresh = extend_indicators(tail, new_bars.select(*CONSOLIDATED_COLUMNS), ma_windows, vol_window)
    fresh = cut_lineage(fresh.select(*schema.fieldNames()), "appended")
    fresh.write.mode("append").partitionBy("symbol").parquet(stored_path)
    return fresh
