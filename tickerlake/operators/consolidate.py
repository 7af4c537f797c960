"""Merging deliveries into one current series per ticker.

A ticker can be re-sent in every delivery (with restated history), twice in
one folder under names that differ in letter case, or with a line repeated.
All of these collapse on the key (symbol, date): the bar of the latest
delivery wins -- latest `drop_date`, then higher `drop_id` -- and inside a
delivery the greatest file name, then the greatest line number.

The merge is a hash aggregate on (symbol, date) with a partial aggregate
before the shuffle, so a ticker re-sent in every delivery is reduced to one
row per date and map task before any data moves, and no ticker's raw history
ever lands in a single task. To allow hashing, the order of the bars is one
number: the place of the file among its ticker's files, then the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import is_price_file, symbol_from_file_name
from ..schema import BAR_VALUE_COLUMNS, CONSOLIDATED_COLUMNS
from ..session import broadcast_if_bounded, broadcast_limit_bytes
from ..sources.tables import Deliveries

VALUE_COLUMNS = tuple(c for c in BAR_VALUE_COLUMNS if c != "date")


def _delivery_dates(bars: DataFrame, deliveries: DataFrame) -> DataFrame:
    spark = bars.sparkSession
    side = broadcast_if_bounded(
        deliveries.select("drop_id", "drop_date"), deliveries.count(), 32, broadcast_limit_bytes(spark)
    )
    return bars.join(side, "drop_id")


def _file_places(tables: Deliveries) -> DataFrame:
    """(drop_id, file_name, file_place): each price file's place among its ticker's files, oldest delivery first."""
    oldest_first = Window.partitionBy("symbol").orderBy("drop_date", "drop_id", "file_name")
    dates = tables.deliveries.groupBy("drop_id").agg(F.max("drop_date").alias("drop_date"))
    files = tables.files.where(is_price_file("file_name")).select("drop_id", "file_name").distinct()
    return (
        files.withColumn("symbol", symbol_from_file_name("file_name"))
        .join(dates, "drop_id")
        .select("drop_id", "file_name", F.row_number().over(oldest_first).cast("bigint").alias("file_place"))
    )


def _with_age(bars: DataFrame, tables: Deliveries) -> DataFrame:
    """Add `age`, one number that grows with delivery, file name and line among the bars of a ticker."""
    places = broadcast_if_bounded(_file_places(tables), tables.files.count(), 96, broadcast_limit_bytes(bars.sparkSession))
    age = F.shiftleft("file_place", 32) + F.col("line_no")
    return bars.join(places, ["drop_id", "file_name"]).withColumn("age", age)


def consolidate_bars(bars: DataFrame, tables: Deliveries) -> DataFrame:
    """One row per (symbol, date) from the latest delivery holding it.

    `bars` has the ingest columns (drop_id, file_name, line_no, symbol, date,
    prices, volume) and comes from files of `tables`; the result keeps the bar
    columns and the `drop_id` it was taken from. A NULL date is one date.
    """
    return (
        _with_age(bars, tables)
        .groupBy("symbol", "date")
        .agg(*[F.max_by(c, "age").alias(c) for c in (*VALUE_COLUMNS, "drop_id")])
        .select(*CONSOLIDATED_COLUMNS)
    )


def bars_per_delivery(bars: DataFrame) -> DataFrame:
    """One bar per (drop_id, symbol, date): the greatest file name, then line number."""
    win = F.max_by(F.struct(*VALUE_COLUMNS), F.struct("file_name", "line_no"))
    return (
        bars.groupBy("drop_id", "symbol", "date")
        .agg(win.alias("_w"))
        .select("drop_id", "symbol", "date", *[F.col(f"_w.{c}").alias(c) for c in VALUE_COLUMNS])
    )


def restated_bars(bars: DataFrame, deliveries: DataFrame) -> DataFrame:
    """(symbol, date) pairs whose earliest and latest delivered bars differ.

    Each delivery's own bar is chosen first; then the earliest and the
    latest delivery (by drop_date, drop_id) are compared on all six values,
    NULL equal to NULL.
    """
    per = _delivery_dates(bars_per_delivery(bars), deliveries)
    key = F.struct("drop_date", "drop_id")
    vals = F.struct(*VALUE_COLUMNS)
    agg = per.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(F.struct(F.col("drop_id"), vals.alias("v")), key).alias("first"),
        F.max_by(F.struct(F.col("drop_id"), vals.alias("v")), key).alias("last"),
    )
    return agg.where((F.col("n") >= 2) & ~F.col("first.v").eqNullSafe(F.col("last.v"))).select(
        "symbol",
        "date",
        F.col("first.drop_id").alias("first_drop_id"),
        F.col("last.drop_id").alias("last_drop_id"),
        F.col("first.v.close").alias("first_close"),
        F.col("last.v.close").alias("last_close"),
    )


def duplicate_bars(bars: DataFrame) -> DataFrame:
    """Per delivery, the (symbol, date) held by two or more lines.

    lines: rows; versions: distinct value tuples (NULL equal to NULL);
    files: distinct file names. Aggregated in two hash stages -- by value
    tuple and file, then by key -- so no distinct aggregate expands the rows.
    """
    key = ["drop_id", "symbol", "date"]
    stage = bars.groupBy(*key, F.struct(*VALUE_COLUMNS).alias("v"), "file_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    by_version = stage.groupBy(*key, "v").agg(F.sum("n").alias("n"))
    by_file = stage.groupBy(*key, "file_name").agg(F.lit(1).alias("one"))
    lines = by_version.groupBy(*key).agg(F.sum("n").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("versions"))
    files = by_file.groupBy(*key).agg(F.count(F.lit(1)).alias("files"))
    return (
        lines.where(F.col("lines") >= 2)
        .join(files, [lines[k].eqNullSafe(files[k]) for k in key])
        .select(*[lines[k] for k in key], "lines", "versions", "files")
    )


def dated_bars_per_delivery(bars: DataFrame, deliveries: DataFrame) -> DataFrame:
    """`bars_per_delivery` with each delivery's `drop_date`: all that a later merge needs."""
    return _delivery_dates(bars_per_delivery(bars), deliveries)


def latest_bars(dated: DataFrame) -> DataFrame:
    """One row per (symbol, date) of `dated_bars_per_delivery` rows: that of the greatest (drop_date, drop_id)."""
    win = F.max_by(F.struct(*VALUE_COLUMNS, "drop_id"), F.struct("drop_date", "drop_id"))
    return (
        dated.groupBy("symbol", "date")
        .agg(win.alias("_w"))
        .select("symbol", "date", *[F.col(f"_w.{c}").alias(c) for c in VALUE_COLUMNS], F.col("_w.drop_id").alias("drop_id"))
        .select(*CONSOLIDATED_COLUMNS)
    )


def bar_versions(bars: DataFrame, tables: Deliveries) -> DataFrame:
    """Every version of every (symbol, date), numbered from 1 in delivery order.

    A delivery starts a version when it is the first to hold the bar or when any
    value differs from the version before (NULL equals NULL), also if an earlier
    value returns. `from_drop_id` starts the version, `to_drop_id` the next one;
    it is NULL for the current version. A NULL date is one date.

    Each delivery's own bar is chosen by a hash aggregate; the window then holds
    one row per delivery of a single bar.
    """
    delivered = (
        _with_age(bars, tables)
        .groupBy("symbol", "date", "drop_id")
        .agg(*[F.max_by(c, "age").alias(c) for c in VALUE_COLUMNS], F.max("age").alias("age"))
    )
    in_order = Window.partitionBy("symbol", "date").orderBy("age")
    values = F.struct(*VALUE_COLUMNS)
    return (
        delivered.withColumn("changed", ~values.eqNullSafe(F.lag(values).over(in_order)))
        .where("changed")
        .withColumns({"version": F.row_number().over(in_order), "to_drop_id": F.lead("drop_id").over(in_order)})
        .select("symbol", "date", "version", *VALUE_COLUMNS, F.col("drop_id").alias("from_drop_id"), "to_drop_id")
    )
