"""Indicators: a hand-checked series, a brute-force comparison and window rules."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tickerlake.operators import extend_indicators, with_indicators, with_moving_averages, with_return
from tickerlake.operators.indicators import stored_tail
from tickerlake.schema import BAR_SCHEMA

D = dt.date


def bars(spark, rows):
    """rows: (symbol, date, close); the other prices copy close, volume is 1."""
    return spark.createDataFrame(
        [(s, d, c, c, c, c, c, 1) for s, d, c in rows], BAR_SCHEMA
    )


HAND_SERIES = [
    ("HAND", D(2024, 1, 2), 10.0),
    ("HAND", D(2024, 1, 3), 20.0),
    ("HAND", D(2024, 1, 4), 10.0),
    ("HAND", D(2024, 1, 18), 15.0),
    ("HAND", D(2024, 1, 19), None),
    ("HAND", D(2024, 1, 22), 30.0),
    ("HAND", D(2024, 1, 23), 15.0),
]

# date, return_1d, vol_2d, ma_2, ma_3, worked out by hand.
HAND_EXPECTED = [
    (D(2024, 1, 2), None, None, 10.0, 10.0),
    (D(2024, 1, 3), 1.0, 0.0, 15.0, 15.0),
    (D(2024, 1, 4), -0.5, 0.75, 15.0, 40 / 3),
    (D(2024, 1, 18), 0.5, 0.5, 12.5, 15.0),
    (D(2024, 1, 19), None, 0.0, 15.0, 12.5),
    (D(2024, 1, 22), None, None, 30.0, 22.5),
    (D(2024, 1, 23), -0.5, 0.0, 22.5, 22.5),
]


def approx(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


def test_hand_series(spark):
    out = with_indicators(bars(spark, HAND_SERIES), ma_windows=(2, 3), vol_window=2)
    got = [
        (r.date, r.return_1d, r.vol_2d, r.ma_2, r.ma_3)
        for r in out.orderBy("date").collect()
    ]
    assert len(got) == len(HAND_EXPECTED)
    for g, e in zip(got, HAND_EXPECTED):
        assert g[0] == e[0]
        assert all(approx(x, y) for x, y in zip(g[1:], e[1:])), (g, e)


def brute_force(rows, ma_windows, vol_window):
    """Indicators computed directly from their definitions, one symbol at a time."""
    by_symbol = {}
    for s, d, c in rows:
        by_symbol.setdefault(s, []).append((d, c))
    out = {}
    for s, series in by_symbol.items():
        series.sort(key=lambda x: (x[0] is not None, x[0]))
        closes = [c for _, c in series]
        rets = []
        for i, c in enumerate(closes):
            prev = closes[i - 1] if i > 0 else None
            rets.append(None if (prev is None or c is None or prev == 0) else c / prev - 1)
        for i, (d, c) in enumerate(series):
            window = [r for r in rets[max(0, i - vol_window + 1): i + 1] if r is not None]
            if window:
                m = sum(window) / len(window)
                vol = math.sqrt(sum((r - m) ** 2 for r in window) / len(window))
            else:
                vol = None
            mas = []
            for w in ma_windows:
                vals = [x for x in closes[max(0, i - w + 1): i + 1] if x is not None]
                mas.append(sum(vals) / len(vals) if vals else None)
            out[(s, d)] = (rets[i], vol, *mas)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for s in ["AAA", "BB.B", "C+"]:
        day = D(2020, 1, 1)
        for _ in range(rnd.randint(1, 40)):
            day += dt.timedelta(days=rnd.choice([1, 1, 1, 3, 12]))
            close = rnd.choice([None, 0.0, round(rnd.uniform(1, 100), 2), round(rnd.uniform(1, 100), 6)])
            rows.append((s, day, close))
    rows.append(("C+", None, 5.0))  # a NULL date sorts first
    ma, vol = (1, 3, 7), 4
    got = with_indicators(bars(spark, rows), ma_windows=ma, vol_window=vol).collect()
    expected = brute_force(rows, ma, vol)
    assert len(got) == len(rows)
    for r in got:
        e = expected[(r.symbol, r.date)]
        g = (r.return_1d, r.vol_4d, r.ma_1, r.ma_3, r.ma_7)
        assert all(approx(x, y) for x, y in zip(g, e)), (r, e)


def test_ma_1_is_close_and_symbols_independent(spark):
    rows = [("X", D(2021, 1, d), float(d)) for d in range(1, 11)] + [("Y", D(2021, 1, d), 100.0 - d) for d in range(1, 6)]
    both = with_moving_averages(bars(spark, rows), windows=(1, 3))
    alone = with_moving_averages(bars(spark, [r for r in rows if r[0] == "X"]), windows=(1, 3))
    assert all(r.ma_1 == r.close for r in both.collect())
    a = {(r.date, r.ma_3) for r in both.where(F.col("symbol") == "X").collect()}
    b = {(r.date, r.ma_3) for r in alone.collect()}
    assert a == b


def test_appending_later_rows_changes_no_earlier_value(spark):
    rows = [("X", D(2021, 2, 1) + dt.timedelta(days=i), float(10 + (i * 7) % 5)) for i in range(30)]
    short = {r.date: r for r in with_indicators(bars(spark, rows[:20])).collect()}
    long = {r.date: r for r in with_indicators(bars(spark, rows)).collect()}
    for d, r in short.items():
        assert all(approx(getattr(r, c), getattr(long[d], c)) for c in ("return_1d", "vol_20d", "ma_20", "ma_50"))


def test_zero_previous_close_gives_null_return(spark):
    rows = [("Z", D(2022, 3, 1), 0.0), ("Z", D(2022, 3, 2), 5.0), ("Z", D(2022, 3, 3), 10.0)]
    got = [r.return_1d for r in with_return(bars(spark, rows)).orderBy("date").collect()]
    assert got == [None, None, 1.0]


def test_window_sizes(spark):
    df = bars(spark, HAND_SERIES)
    with pytest.raises(ValueError):
        with_indicators(df, ma_windows=(0,))
    with pytest.raises(ValueError):
        with_indicators(df, vol_window=0)
    out = with_indicators(df, ma_windows=(5, 5, 2), vol_window=10)
    assert [c for c in out.columns if c.startswith("ma_")] == ["ma_5", "ma_2"]
    assert "vol_10d" in out.columns


def test_missing_input_columns(spark):
    df = bars(spark, HAND_SERIES).drop("close")
    with pytest.raises(ValueError, match="close"):
        with_indicators(df)


def test_one_shuffle_for_all_indicators(spark):
    out = with_indicators(bars(spark, HAND_SERIES))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Sort [") == 1


def test_extend_matches_full_computation(spark):
    rows = [("X", D(2023, 1, 1) + dt.timedelta(days=i), float(50 + (i * 13) % 17)) for i in range(80)]
    rows += [("Y", D(2023, 1, 1) + dt.timedelta(days=i), float(20 + (i * 5) % 7)) for i in range(10)]
    full = {(r.symbol, r.date): r for r in with_indicators(bars(spark, rows)).collect()}
    cut = D(2023, 3, 1)
    stored = with_indicators(bars(spark, [r for r in rows if r[0] == "X" and r[1] < cut]))
    new = bars(spark, [r for r in rows if r[0] == "Y" or r[1] >= cut])
    got = extend_indicators(stored, new).collect()
    assert len(got) == len([r for r in rows if r[0] == "Y" or r[1] >= cut])
    for r in got:
        e = full[(r.symbol, r.date)]
        assert all(approx(getattr(r, c), getattr(e, c)) for c in ("return_1d", "vol_20d", "ma_20", "ma_50")), r


def test_extend_needs_only_the_last_stored_rows(spark):
    rows = [(name, D(2023, 1, 1) + dt.timedelta(days=i), float(50 + (i * 13) % 17)) for name in "XYZ" for i in range(30)]
    stored = with_indicators(bars(spark, [r for r in rows if r[1] < D(2023, 1, 21)]), (2, 5), 4)
    new = bars(spark, [r for r in rows if r[1] >= D(2023, 1, 21) and r[0] != "Z"])
    tail = stored_tail(stored, new, (2, 5), 4)
    assert {(r.symbol, r.date.day) for r in tail.collect()} == {(name, day) for name in "XY" for day in range(17, 21)}
    assert sorted(extend_indicators(tail, new, (2, 5), 4).collect()) == sorted(extend_indicators(stored, new, (2, 5), 4).collect())


def test_extend_with_long_gaps_and_null_dates(spark):
    # X has a year-long gap inside its last 50 rows; Y has a NULL-dated row and little history.
    rows = [("X", D(2019, 1, 1) + dt.timedelta(days=i), float(30 + i % 9)) for i in range(40)]
    rows += [("X", D(2020, 6, 1) + dt.timedelta(days=i), float(40 + i % 4)) for i in range(15)]
    rows += [("Y", None, 7.0), ("Y", D(2020, 6, 1), 8.0), ("Y", D(2020, 6, 2), 9.0)]
    cut = D(2020, 6, 10)
    full = {(r.symbol, r.date): r for r in with_indicators(bars(spark, rows)).collect()}
    stored = with_indicators(bars(spark, [r for r in rows if r[1] is None or r[1] < cut]))
    new = bars(spark, [r for r in rows if r[1] is not None and r[1] >= cut] + [("Y", D(2020, 6, 11), 10.0)])
    full.update({(r.symbol, r.date): r for r in with_indicators(bars(spark, rows + [("Y", D(2020, 6, 11), 10.0)])).collect()})
    got = extend_indicators(stored, new).collect()
    assert len(got) == 7
    for r in got:
        e = full[(r.symbol, r.date)]
        assert all(approx(getattr(r, c), getattr(e, c)) for c in ("return_1d", "vol_20d", "ma_20", "ma_50")), r
