"""Builders for small delivery and listing tables written in the tests themselves.

All tickers, prices and names here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickerlake.sources import Deliveries
from tickerlake.sources.tables import RAW_SCHEMAS

STANDARD_HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"


def deliveries(spark: SparkSession, folders: list[tuple], files: dict) -> Deliveries:
    """Delivery tables from {(drop_id, file_name): [line, ...]}.

    `folders` holds (drop_id, drop_date, arrived_at) tuples. A file whose
    list is empty is a zero-byte file; line numbers start at 1.
    """
    d_rows = [(i, day, f"incoming/{day}/batch-{i}", arrived) for i, day, arrived in folders]
    f_rows, l_rows = [], []
    for (drop_id, name), lines in files.items():
        size = sum(len(x.encode()) + 1 for x in lines)
        f_rows.append((drop_id, name, size, dt.datetime(2020, 1, 1)))
        for n, text in enumerate(lines, start=1):
            l_rows.append((drop_id, name, n, text))
    return Deliveries(
        spark.createDataFrame(d_rows, RAW_SCHEMAS["deliveries"]),
        spark.createDataFrame(f_rows, RAW_SCHEMAS["price_files"]),
        spark.createDataFrame(l_rows, RAW_SCHEMAS["price_lines"]),
    )


def listings(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A raw listings table; missing fields default to plain values."""
    base = {
        "symbol": None,
        "nasdaq_traded": "Y",
        "security_name": "Invented Holdings Inc. Common Stock",
        "listing_exchange": "Q",
        "market_category": "G",
        "etf": "N",
        "round_lot_size": "100.0",
        "test_issue": "N",
        "financial_status": "N",
        "cqs_symbol": None,
        "nasdaq_symbol": None,
        "nextshares": "N",
    }
    cols = RAW_SCHEMAS["listings"].fieldNames()
    out = []
    for r in rows:
        v = dict(base)
        v.update(r)
        out.append(tuple(v[c] for c in cols))
    return spark.createDataFrame(out, RAW_SCHEMAS["listings"])


def series_lines(start: dt.date, closes: list, header: str = STANDARD_HEADER) -> list[str]:
    """Lines of a price file with one bar per weekday from `start`; None gives an empty close."""
    lines = [header]
    day = start
    for c in closes:
        while day.weekday() >= 5:
            day += dt.timedelta(days=1)
        close = "" if c is None else repr(float(c))
        lines.append(f"{day.isoformat()},{close},{close},{close},{close},{close},1000")
        day += dt.timedelta(days=1)
    return lines
