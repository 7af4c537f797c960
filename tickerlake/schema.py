"""Column names, header spellings and output schemas shared by every job.

The values below define the data model of a daily-bar delivery: how a price
file header maps onto the seven standard bar columns, which listing columns
are known, and the column order of the enriched result.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seven standard bar columns, in the order used for checks and output.
BAR_VALUE_COLUMNS = ("date", "open", "high", "low", "close", "adj_close", "volume")
PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")

# Price file header spellings and the standard column each one maps to.
# Matching is exact: any other spelling (for example "DATE" or "adj close")
# maps to nothing.
HEADER_SPELLINGS = {
    "Date": "date",
    "date": "date",
    "Open": "open",
    "open": "open",
    "High": "high",
    "high": "high",
    "Low": "low",
    "low": "low",
    "Close": "close",
    "close": "close",
    "Adj Close": "adj_close",
    "Adj_Close": "adj_close",
    "adj_close": "adj_close",
    "Volume": "volume",
    "volume": "volume",
}

# Listings file header -> raw column name of the listings table, in file order.
LISTING_FILE_HEADERS = {
    "Nasdaq Traded": "nasdaq_traded",
    "Symbol": "symbol",
    "Security Name": "security_name",
    "Listing Exchange": "listing_exchange",
    "Market Category": "market_category",
    "ETF": "etf",
    "Round Lot Size": "round_lot_size",
    "Test Issue": "test_issue",
    "Financial Status": "financial_status",
    "CQS Symbol": "cqs_symbol",
    "NASDAQ Symbol": "nasdaq_symbol",
    "NextShares": "nextshares",
}

# Raw listings column -> ingested column, in the fixed output order.
# nasdaq_traded is read but never kept.
LISTING_COLUMNS = {
    "symbol": "symbol",
    "security_name": "security_name",
    "listing_exchange": "listing_exchange",
    "market_category": "market_category",
    "etf": "is_etf",
    "round_lot_size": "round_lot_size",
    "test_issue": "test_issue",
    "financial_status": "financial_status",
    "cqs_symbol": "cqs_symbol",
    "nasdaq_symbol": "nasdaq_symbol",
    "nextshares": "nextshares",
}
LISTING_OUTPUT_COLUMNS = tuple(LISTING_COLUMNS.values())
LISTING_ATTRIBUTE_COLUMNS = LISTING_OUTPUT_COLUMNS[1:]

BAR_COLUMNS = ("symbol",) + BAR_VALUE_COLUMNS
INGEST_COLUMNS = ("drop_id", "file_name", "line_no") + BAR_COLUMNS
CONSOLIDATED_COLUMNS = BAR_COLUMNS + ("drop_id",)

DEFAULT_MA_WINDOWS = (20, 50)
DEFAULT_VOL_WINDOW = 20

BAR_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

CONSOLIDATED_SCHEMA = T.StructType(list(BAR_SCHEMA.fields) + [T.StructField("drop_id", T.LongType())])

LISTING_SCHEMA = T.StructType(
    [
        T.StructField(name, T.DoubleType() if name == "round_lot_size" else T.StringType())
        for name in LISTING_OUTPUT_COLUMNS
    ]
)


def return_column() -> str:
    return "return_1d"


def volatility_column(window: int) -> str:
    return f"vol_{window}d"


def average_column(window: int) -> str:
    return f"ma_{window}"


def indicator_columns(ma_windows=DEFAULT_MA_WINDOWS, vol_window=DEFAULT_VOL_WINDOW) -> tuple[str, ...]:
    """Names of the indicator columns for the given window sizes, in output order."""
    return (return_column(), volatility_column(vol_window)) + tuple(
        average_column(w) for w in unique_windows(ma_windows)
    )


def enriched_columns(ma_windows=DEFAULT_MA_WINDOWS, vol_window=DEFAULT_VOL_WINDOW) -> tuple[str, ...]:
    """Column order of the enriched result: bar, indicators, then listing attributes."""
    return BAR_COLUMNS + indicator_columns(ma_windows, vol_window) + LISTING_ATTRIBUTE_COLUMNS


def enriched_schema(ma_windows=DEFAULT_MA_WINDOWS, vol_window=DEFAULT_VOL_WINDOW) -> T.StructType:
    fields = list(BAR_SCHEMA.fields)
    fields += [T.StructField(c, T.DoubleType()) for c in indicator_columns(ma_windows, vol_window)]
    fields += [f for f in LISTING_SCHEMA.fields if f.name != "symbol"]
    return T.StructType(fields)


def unique_windows(windows) -> tuple[int, ...]:
    """Validate window sizes and drop repeats, keeping first-seen order."""
    out: list[int] = []
    for w in windows:
        if isinstance(w, bool) or not isinstance(w, int):
            raise ValueError(f"window size must be an integer, got {w!r}")
        if w < 1:
            raise ValueError(f"window size must be at least 1, got {w}")
        if w not in out:
            out.append(w)
    return tuple(out)
