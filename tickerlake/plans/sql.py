"""The enriched result as a SQL view, and the two SQL reports over it.

Column names in the report text follow the configured window sizes, so a
run without a 20-row volatility or a 50-row average still reports.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ..schema import DEFAULT_MA_WINDOWS, DEFAULT_VOL_WINDOW, average_column, unique_windows, volatility_column

VIEW_NAME = "prices_enriched"

# First five rows by ticker, then date (Spark sorts NULL first in ascending order).
ORDERED_SAMPLE_SQL = """
SELECT symbol, date, close, {averages}, {volatility} AS daily_volatility
FROM {view}
ORDER BY symbol, date
LIMIT 5
"""

# Per-ticker row count, mean close and mean volatility over the whole view.
SYMBOL_SUMMARY_SQL = """
SELECT symbol,
       COUNT(*)          AS num_rows,
       AVG(close)        AS avg_close,
       AVG({volatility}) AS avg_volatility
FROM {view}
GROUP BY symbol
ORDER BY symbol
"""


@dataclass(frozen=True)
class SqlReports:
    view: str
    sample: DataFrame
    summary: DataFrame


def register_view(enriched: DataFrame, name: str = VIEW_NAME) -> str:
    """Register (or replace) the session temporary view over the enriched result."""
    enriched.createOrReplaceTempView(name)
    return name


def sql_reports(
    enriched: DataFrame,
    ma_windows: Iterable[int] = DEFAULT_MA_WINDOWS,
    vol_window: int = DEFAULT_VOL_WINDOW,
    view: str = VIEW_NAME,
) -> SqlReports:
    """Register the view and return the ordered sample and the per-ticker summary."""
    spark = enriched.sparkSession
    register_view(enriched, view)
    averages = ", ".join(average_column(m) for m in unique_windows(ma_windows))
    vol = volatility_column(vol_window)
    sample = spark.sql(ORDERED_SAMPLE_SQL.format(averages=averages, volatility=vol, view=view))
    summary = spark.sql(SYMBOL_SUMMARY_SQL.format(volatility=vol, view=view))
    return SqlReports(view, sample, summary)
