"""Market analysis against hand-made series and plain Python.

Every ticker and price below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tickerlake import analysis
from tickerlake.operators import with_return
from tickerlake.schema import BAR_SCHEMA

from .builders import listings
from .compare import diff_rows

D = dt.date
DAY = dt.timedelta(days=1)


def bars_of(spark, series: dict, start=D(2020, 1, 1)):
    """Bars with the given adjusted closes on consecutive days; a None day has no bar at all."""
    rows = []
    for symbol, prices in series.items():
        for i, price in enumerate(prices):
            if price != "none":
                rows.append((symbol, start + i * DAY, price, price, price, price, price, 10))
    return spark.createDataFrame(rows, BAR_SCHEMA)


def returns_of(spark, series: dict):
    """Indicator rows that hold these daily returns."""
    rows = [(symbol, D(2020, 1, 1) + i * DAY, r) for symbol, own in series.items() for i, r in enumerate(own)]
    return spark.createDataFrame(rows, "symbol string, date date, return_1d double")


def test_period_bars_skip_missing_fields(spark):
    rows = [
        ("A", D(2020, 1, 30), None, 5.0, 2.0, 3.0, None, 1),
        ("A", D(2020, 1, 31), 4.0, 0.0, None, None, None, None),
        ("A", D(2020, 2, 1), 6.0, 7.0, 6.0, 6.5, 1.0, 5),
        ("A", None, 9.0, 9.0, 9.0, 9.0, 9.0, 9),
        ("B", D(2020, 2, 3), None, None, None, None, None, None),
    ]
    bars = spark.createDataFrame(rows, BAR_SCHEMA)
    assert not diff_rows(
        analysis.period_bars(bars).collect(),
        [
            ("A", D(2020, 1, 1), 4.0, 5.0, 2.0, 3.0, None, 1, 2),
            ("A", D(2020, 2, 1), 6.0, 7.0, 6.0, 6.5, 1.0, 5, 1),
            ("B", D(2020, 2, 1), None, None, None, None, None, None, 1),
        ],
    )
    # 27 January 2020 is a Monday; the Saturday after it belongs to its week.
    assert not diff_rows(
        analysis.period_bars(bars, "week").collect(),
        [
            ("A", D(2020, 1, 27), 4.0, 7.0, 2.0, 6.5, 1.0, 6, 3),
            ("B", D(2020, 2, 3), None, None, None, None, None, None, 1),
        ],
    )
    with pytest.raises(ValueError, match="period"):
        analysis.period_bars(bars, "year")


def test_exchange_index_counts_each_membership_once(spark):
    indicators = returns_of(spark, {"A": [None, 0.1, -0.2], "B": [None, 0.3, 0.0], "C": [None, -1.0, 0.5]})
    raw = [("A", "N"), ("A", "N"), ("A", "Q"), ("B", "N")]
    member = listings(spark, [{"symbol": s, "listing_exchange": e} for s, e in raw])
    got = analysis.exchange_index(indicators, member).collect()
    expected = [
        ("N", D(2020, 1, 2), 2, 2, 0, 0.2, 120.0),
        ("N", D(2020, 1, 3), 2, 0, 1, -0.1, 108.0),
        ("Q", D(2020, 1, 2), 1, 1, 0, 0.1, 110.0),
        ("Q", D(2020, 1, 3), 1, 0, 1, -0.2, 88.0),
        (None, D(2020, 1, 3), 1, 1, 0, 0.5, 150.0),
    ]
    assert not diff_rows(got, expected)
    assert not diff_rows(analysis.exchange_index(indicators, member.union(member)).collect(), expected)


def plain_trades(series: dict, fast: int, slow: int, start=D(2020, 1, 1)) -> list[tuple]:
    """The crossover rule as a plain loop over each ticker's days."""
    trades = []
    for symbol, prices in series.items():
        entry, held = None, 0
        for i, price in enumerate(prices):
            if i + 1 < slow or price is None or price <= 0:
                continue
            day = start + i * DAY
            short = [p for p in prices[i + 1 - fast : i + 1] if p is not None]
            long = [p for p in prices[i + 1 - slow : i + 1] if p is not None]
            mean = sum(long) / len(long)
            if sum(short) / len(short) - mean > 1e-9 * abs(mean):
                entry, held = entry or (day, price), held + 1
            elif entry:
                trades.append((symbol, entry[0], day, entry[1], price, held, price / entry[1] - 1))
                entry, held = None, 0
        if entry:
            trades.append((symbol, entry[0], None, entry[1], None, held, None))
    return trades


def test_crossover_trades_equal_a_plain_loop(spark):
    random.seed(3)
    series = {f"T{n}": [round(random.uniform(5, 15), 1) for _ in range(60)] for n in range(4)}
    series["GAPS"] = [random.choice([None, 0.0, 3.0, 4.0, 5.0]) for _ in range(80)]
    series["FLAT"] = [0.1 * 3] * 40
    series["OPEN"] = [1.0] * 20 + [2.0]
    series["SHORT"] = [1.0, 2.0, 3.0]
    expected = plain_trades(series, 3, 8)
    assert any(trade[2] is None for trade in expected) and any(trade[2] for trade in expected)
    assert not diff_rows(analysis.crossover_trades(bars_of(spark, series), 3, 8).collect(), expected)
    with pytest.raises(ValueError, match="shorter"):
        analysis.crossover_trades(bars_of(spark, series), 8, 8)


def test_risk_report_ties_and_flat_benchmark(spark):
    series = {
        "MARKET": [10.0, 11.0, 12.1, 12.1],
        # The high of 8 is reached twice, and the fall to 4 too.
        "TIES": [4.0, 8.0, 4.0, 8.0, 4.0, 6.0],
        "RISES": [1.0, 2.0, 3.0],
        "BARE": [None, 0.0],
        "ONE": [5.0],
    }
    got = analysis.risk_report(with_return(bars_of(spark, series), "adj_close"), "MARKET")
    report = {row.symbol: row for row in got.collect()}
    assert set(report) == {"MARKET", "TIES", "RISES", "ONE"}
    ties = report["TIES"]
    assert (ties.max_drawdown, ties.peak_date, ties.trough_date) == (-0.5, D(2020, 1, 2), D(2020, 1, 3))
    assert (ties.total_return, ties.common_days) == (0.5, 3)
    rises = report["RISES"]
    assert (rises.max_drawdown, rises.peak_date, rises.trough_date) == (0.0, D(2020, 1, 1), D(2020, 1, 1))
    assert report["MARKET"].beta == pytest.approx(1)
    assert (report["ONE"].common_days, report["ONE"].beta, report["ONE"].total_return) == (0, None, 0.0)
    flat = analysis.risk_report(with_return(bars_of(spark, series | {"MARKET": [7.0] * 6}), "adj_close"), "MARKET")
    assert {row.beta for row in flat.collect()} == {None}
    absent = analysis.risk_report(with_return(bars_of(spark, series), "adj_close"), "NOSUCH").collect()
    assert {row.common_days for row in absent} == {0}


def plain_peers(series: dict, k: int, min_days: int) -> list[tuple]:
    out = []
    for a, left in series.items():
        found = []
        for b, right in series.items():
            both = [(x, y) for x, y in zip(left, right) if x is not None and y is not None and x > -1 and y > -1]
            if a == b or len(both) < min_days:
                continue
            xs, ys = [x for x, _ in both], [y for _, y in both]
            if min(xs) == max(xs) or min(ys) == max(ys):
                continue
            mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
            up = sum((x - mx) * (y - my) for x, y in both)
            found.append((-up / (sum((x - mx) ** 2 for x in xs) * sum((y - my) ** 2 for y in ys)) ** 0.5, b, len(both)))
        out += [(a, rank, b, -minus, days) for rank, (minus, b, days) in enumerate(sorted(found)[:k], 1)]
    return out
