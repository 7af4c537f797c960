"""Trades of the moving-average crossover rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.indicators import with_moving_averages

# Averages closer than this share of the slow one count as equal, whatever their rounding.
EQUAL_SHARE = 1e-9


def crossover_trades(bars: DataFrame, fast: int = 20, slow: int = 50, value: str = "adj_close") -> DataFrame:
    """One row per trade: an unbroken run of rows whose fast average is above the slow one.

    `bars` hold one row per (symbol, date). A ticker can be traded from its
    `slow`-th row on, where both averages are full, on rows that have a date and
    a value above 0. A trade is entered at its first row and left at the first
    tradable row after the run; without one it is still open, and its exit and
    return are NULL.

    All windows share one partitioning and order, so the bars are shuffled and
    sorted once.
    """
    if not 0 < fast < slow:
        raise ValueError(f"the fast average must be shorter than the slow one, got {fast} and {slow}")
    order = Window.partitionBy("symbol").orderBy(F.col("date").asc_nulls_first())
    averages = with_moving_averages(bars.select("symbol", "date", value), (fast, slow), value)
    gap = F.col(f"ma_{fast}") - F.col(f"ma_{slow}")
    tradable = (
        averages.withColumn("row", F.row_number().over(order))
        .where((F.col("row") >= slow) & F.col("date").isNotNull() & (F.col(value) > 0))
        .withColumn("up", F.coalesce(gap > EQUAL_SHARE * F.abs(f"ma_{slow}"), F.lit(False)))
    )
    entered = F.col("up") & ~F.lag("up", 1, False).over(order)
    runs = tradable.withColumns(
        {
            "next_date": F.lead("date").over(order),
            "next_price": F.lead(value).over(order),
            "entered": entered.cast("int"),
        }
    ).withColumn("trade", F.sum("entered").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    trades = runs.where("up").groupBy("symbol", "trade").agg(
        F.min("date").alias("entry_date"),
        F.max_by("next_date", "date").alias("exit_date"),
        F.min_by(value, "date").alias("entry_price"),
        F.max_by("next_price", "date").alias("exit_price"),
        F.count(F.lit(1)).alias("bars_held"),
    )
    return trades.drop("trade").withColumn("trade_return", F.col("exit_price") / F.col("entry_price") - 1)
