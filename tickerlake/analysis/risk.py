"""Total return, greatest drawdown and beta of every ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import return_column
from ..session import broadcast_if_bounded, broadcast_limit_bytes, cut_lineage
from .returns import usable_returns


def _drawdowns(prices: DataFrame) -> DataFrame:
    """Per ticker: first and last date, total return, and the greatest fall from an earlier high."""
    so_far = Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    # The greatest price up to each row, with the earliest day that had it.
    high = F.max(F.struct("adj_close", (-F.unix_date("date")).alias("day"))).over(so_far)
    fall = F.struct(
        (F.col("adj_close") / F.col("high.adj_close") - 1).alias("drawdown"),
        F.col("date"),
        F.date_from_unix_date(-F.col("high.day")).alias("peak"),
    )
    return (
        prices.withColumn("high", high)
        .groupBy("symbol")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            (F.max_by("adj_close", "date") / F.min_by("adj_close", "date") - 1).alias("total_return"),
            F.min(fall).alias("worst"),
        )
        .select(
            "symbol",
            "first_date",
            "last_date",
            "total_return",
            F.col("worst.drawdown").alias("max_drawdown"),
            F.col("worst.peak").alias("peak_date"),
            F.col("worst.date").alias("trough_date"),
        )
    )


def _betas(returns: DataFrame, benchmark: str) -> DataFrame:
    """Per ticker: the dates it shares with the benchmark, and the slope of its returns on the benchmark's."""
    market = returns.where(F.col("symbol") == benchmark).select("date", F.col(return_column()).alias("market"))
    market = broadcast_if_bounded(market, market.count(), 32, broadcast_limit_bytes(returns.sparkSession))
    slope = F.regr_slope(return_column(), "market")
    return (
        returns.join(market, "date")
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("common_days"),
            F.when(F.min("market") < F.max("market"), slope).alias("beta"),
        )
    )


def risk_report(indicators: DataFrame, benchmark: str = "ZQIX") -> DataFrame:
    """One row per ticker that has a dated adjusted close above 0.

    `indicators` hold symbol, date, adj_close and return_1d, one row per
    (symbol, date). Drawdowns compare a row with the greatest price up to it; of
    equal drawdowns the earliest counts, and of equal highs too. Beta is NULL
    with fewer than two common dates, or when the benchmark never changed on them.

    The indicators are written to the scratch folder once, since the benchmark
    is read from them as well; its rows, one a date, are broadcast if their count allows.
    """
    stored = cut_lineage(indicators.select("symbol", "date", "adj_close", return_column()), "returns")
    prices = stored.where(F.col("date").isNotNull() & (F.col("adj_close") > 0))
    return (
        _drawdowns(prices)
        .join(_betas(usable_returns(stored), benchmark), "symbol", "left")
        .withColumn("common_days", F.coalesce("common_days", F.lit(0).cast("bigint")))
    )
