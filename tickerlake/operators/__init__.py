"""DataFrame operators: consolidation, indicators and the listing join."""

from .consolidate import (
    bar_versions,
    bars_per_delivery,
    consolidate_bars,
    dated_bars_per_delivery,
    duplicate_bars,
    latest_bars,
    restated_bars,
)
from .enrich import attach_listings, enrich_bars
from .running import running_total
from .indicators import (
    extend_indicators,
    require_columns,
    with_indicators,
    with_moving_averages,
    with_return,
    with_volatility,
)

__all__ = [
    "attach_listings",
    "bar_versions",
    "bars_per_delivery",
    "consolidate_bars",
    "dated_bars_per_delivery",
    "duplicate_bars",
    "enrich_bars",
    "extend_indicators",
    "latest_bars",
    "require_columns",
    "restated_bars",
    "running_total",
    "with_indicators",
    "with_moving_averages",
    "with_return",
    "with_volatility",
]
