"""Per-ticker technical indicators over trailing row windows.

All indicators share one window specification -- partition by ticker,
order by date -- so Spark plans a single shuffle and a single sort for the
return, the volatility and every moving average. Frames count rows, not
calendar days, and start at the series head without warm-up.

The input is expected to hold one row per (symbol, date), as consolidated
bars do; a ticker's window partition is then bounded by the number of
trading days in the data, whatever the data volume.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import (
    DEFAULT_MA_WINDOWS,
    DEFAULT_VOL_WINDOW,
    average_column,
    return_column,
    unique_windows,
    volatility_column,
)


def _spec(key: str, order: str, tiebreak: Sequence[str]):
    return Window.partitionBy(key).orderBy(F.col(order).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in tiebreak])


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"indicator input lacks required columns: {', '.join(missing)}")


def with_return(
    df: DataFrame, value: str = "close", key: str = "symbol", order: str = "date", tiebreak: Sequence[str] = ()
) -> DataFrame:
    """Add `return_1d` = value / previous row's value - 1.

    NULL on a ticker's first row, when either value is NULL, or when the
    previous value is 0 (so one bad price does not stop the job).
    """
    require_columns(df, [key, order, value])
    w = _spec(key, order, tiebreak)
    return df.withColumn(return_column(), F.try_divide(F.col(value), F.lag(value).over(w)) - F.lit(1.0))


def with_volatility(
    df: DataFrame, window: int = DEFAULT_VOL_WINDOW, key: str = "symbol", order: str = "date", tiebreak: Sequence[str] = ()
) -> DataFrame:
    """Add `vol_{N}d`: population standard deviation of `return_1d` over the last N rows."""
    (n,) = unique_windows([window])
    require_columns(df, [key, order, return_column()])
    w = _spec(key, order, tiebreak).rowsBetween(1 - n, 0)
    return df.withColumn(volatility_column(n), F.stddev_pop(return_column()).over(w))


def with_moving_averages(
    df: DataFrame,
    windows: Iterable[int] = DEFAULT_MA_WINDOWS,
    value: str = "close",
    key: str = "symbol",
    order: str = "date",
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Add `ma_{M}` for each size M: mean of the non-NULL values among the last M rows."""
    sizes = unique_windows(windows)
    require_columns(df, [key, order, value])
    base = _spec(key, order, tiebreak)
    return df.withColumns({average_column(m): F.avg(value).over(base.rowsBetween(1 - m, 0)) for m in sizes})


def with_indicators(
    df: DataFrame,
    ma_windows: Iterable[int] = DEFAULT_MA_WINDOWS,
    vol_window: int = DEFAULT_VOL_WINDOW,
    value: str = "close",
    key: str = "symbol",
    order: str = "date",
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Add return, volatility and moving averages, keeping every input row and column."""
    sizes = unique_windows(ma_windows)
    unique_windows([vol_window])
    require_columns(df, [key, order, value])
    out = with_return(df, value, key, order, tiebreak)
    out = with_volatility(out, vol_window, key, order, tiebreak)
    return with_moving_averages(out, sizes, value, key, order, tiebreak)


def stored_tail(
    stored: DataFrame,
    new_bars: DataFrame,
    ma_windows: Iterable[int] = DEFAULT_MA_WINDOWS,
    vol_window: int = DEFAULT_VOL_WINDOW,
    value: str = "close",
) -> DataFrame:
    """The last stored rows of the tickers that have new bars, as many as the windows of the first new bar reach back.

    Columns: symbol, date, `value` and `return_1d`. Each task cuts its rows to that many before the shuffle.
    """
    # The first new return needs the last stored row, whatever the window sizes.
    reach = max((*unique_windows([vol_window]), *unique_windows(ma_windows), 2)) - 1
    recent = stored.join(new_bars.select("symbol").distinct(), "symbol", "left_semi").select("symbol", "date", value, return_column())
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("date").desc_nulls_last()))
    return recent.withColumn("_k", rank).where(F.col("_k") <= reach).drop("_k")


def extend_indicators(
    stored: DataFrame,
    new_bars: DataFrame,
    ma_windows: Iterable[int] = DEFAULT_MA_WINDOWS,
    vol_window: int = DEFAULT_VOL_WINDOW,
    value: str = "close",
) -> DataFrame:
    """Indicators for bars dated after each ticker's last stored row only.

    `stored` holds earlier indicator output (with `return_1d`); `new_bars`
    holds later rows of the same shape without indicators. Only the last
    `max(sizes) - 1` stored rows of the tickers that have new bars are read
    back: they seed the previous value, the volatility frame (their stored
    returns are reused, not recomputed) and the averages. Stored rows are
    not returned and not changed.
    """
    sizes = unique_windows(ma_windows)
    unique_windows([vol_window])
    require_columns(new_bars, ["symbol", "date", value])
    ret, vol = return_column(), volatility_column(vol_window)

    tail = stored_tail(stored, new_bars, sizes, vol_window, value)
    # Seed rows take the new bars' shape, with only key, date and value set.
    kept = {"symbol", "date", value}
    seed = tail.select(
        *[
            (F.col(c) if c in kept else F.lit(None).cast(t)).alias(c)
            for c, t in zip(new_bars.columns, [f.dataType for f in new_bars.schema.fields])
        ],
        F.col(ret).alias("_r"),
        F.lit(False).alias("_new"),
    )
    fresh = new_bars.select("*", F.lit(None).cast("double").alias("_r"), F.lit(True).alias("_new"))
    w = Window.partitionBy("symbol").orderBy(F.col("date").asc_nulls_first())
    both = seed.unionByName(fresh)
    both = both.withColumn(
        "_r", F.when(F.col("_new"), F.try_divide(F.col(value), F.lag(value).over(w)) - F.lit(1.0)).otherwise(F.col("_r"))
    )
    both = both.withColumn(vol, F.stddev_pop("_r").over(w.rowsBetween(1 - vol_window, 0)))
    both = both.withColumns({average_column(m): F.avg(value).over(w.rowsBetween(1 - m, 0)) for m in sizes})
    return both.where(F.col("_new")).select(
        *new_bars.columns, F.col("_r").alias(ret), vol, *[average_column(m) for m in sizes]
    )
