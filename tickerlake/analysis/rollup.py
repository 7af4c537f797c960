"""Rolling daily bars up into weekly or monthly ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIODS = ("month", "week")


def period_bars(bars: DataFrame, period: str = "month") -> DataFrame:
    """One bar per ticker and calendar month, or week from Monday to Sunday.

    `bars` hold one row per (symbol, date); rows without a date are left out.
    Every column skips its own NULLs: the open comes from the first bar that
    has one, close and adjusted close from the last bar that has one. A column
    without any value in the period is NULL. `bars` counts all daily bars.

    All values are hash aggregates with partial results before the shuffle.
    """
    if period not in PERIODS:
        raise ValueError(f"period must be one of {', '.join(PERIODS)}, got {period!r}")

    def day_with(column: str) -> Column:
        return F.when(F.col(column).isNotNull(), F.col("date"))

    return (
        bars.where(F.col("date").isNotNull())
        .groupBy("symbol", F.trunc("date", period).alias("period_start"))
        .agg(
            F.min_by("open", day_with("open")).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", day_with("close")).alias("close"),
            F.max_by("adj_close", day_with("adj_close")).alias("adj_close"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).alias("bars"),
        )
    )
