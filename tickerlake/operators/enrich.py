"""Attaching listing attributes to bars.

The listings are a dimension with one row per listed security. They are
broadcast when their counted size stays under the broadcast limit;
otherwise the join is a sort-merge join on `symbol` that reuses the
ticker partitioning the indicator windows already produced, so only the
listings are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import (
    BAR_COLUMNS,
    DEFAULT_MA_WINDOWS,
    DEFAULT_VOL_WINDOW,
    LISTING_OUTPUT_COLUMNS,
    indicator_columns,
)
from ..session import broadcast_if_bounded, broadcast_limit_bytes
from .indicators import with_indicators

# Estimated bytes of one listings row (eleven short text columns).
LISTING_ROW_BYTES = 256


def listings_side(listings: DataFrame) -> DataFrame:
    spark = listings.sparkSession
    return broadcast_if_bounded(listings, listings.count(), LISTING_ROW_BYTES, broadcast_limit_bytes(spark))


def attach_listings(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Left-join bars to listings on the exact symbol.

    Every bar is kept; a bar pairs with each listing row of its symbol, so a
    symbol listed k times gives k rows per bar, and a bar without a listing
    appears once with NULL attributes. Columns: the bar's, then the
    listing's (without its symbol).
    """
    attrs = [c for c in listings.columns if c != "symbol"]
    side = listings_side(listings.where(F.col("symbol").isNotNull()))
    return bars.join(side, "symbol", "left").select(*bars.columns, *attrs)


def enrich_bars(
    bars: DataFrame,
    listings: DataFrame,
    ma_windows: Iterable[int] = DEFAULT_MA_WINDOWS,
    vol_window: int = DEFAULT_VOL_WINDOW,
) -> DataFrame:
    """Indicators on consolidated bars, then listing attributes.

    Indicators are computed before the join, so repeated listings copy a
    bar's indicator values and never change them.
    """
    ma_windows = tuple(ma_windows)
    with_ind = with_indicators(bars.select(*BAR_COLUMNS), ma_windows, vol_window)
    out = attach_listings(with_ind, listings)
    listing_cols = [c for c in LISTING_OUTPUT_COLUMNS if c in listings.columns and c != "symbol"]
    return out.select(*BAR_COLUMNS, *indicator_columns(ma_windows, vol_window), *listing_cols)
