"""Properties: results do not depend on input order or partitioning."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tickerlake import sources
from tickerlake.plans import enriched_result
from tickerlake.sources import Deliveries

from .compare import diff_rows


def test_order_and_partitioning_do_not_matter(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    t = sources.read_deliveries(spark, folder)
    listings = sources.ingest_listings(sources.read_raw_listings(spark, folder))
    base = enriched_result(t, listings).collect()
    shuffled = Deliveries(
        t.deliveries.orderBy(F.rand(3)),
        t.files.repartition(5).orderBy(F.rand(5)),
        t.lines.repartition(7, "line").orderBy(F.rand(7)),
    )
    again = enriched_result(shuffled, listings.orderBy(F.rand(11))).collect()
    assert not diff_rows(again, base)


def test_indicators_match_definitions_for_generated_series(spark):
    import datetime as dt

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    from tickerlake.operators import with_indicators
    from tickerlake.schema import BAR_SCHEMA

    from .test_indicators import approx, brute_force

    closes = st.one_of(st.none(), st.just(0.0), st.floats(min_value=0.01, max_value=1e4, allow_nan=False))
    series = st.lists(st.tuples(st.sampled_from(["A", "B.C"]), st.integers(0, 400), closes), min_size=1, max_size=40)

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(series, st.integers(1, 6), st.integers(1, 6))
    def check(raw, ma, vol):
        seen, rows = set(), []
        for sym, day, close in raw:
            date = None if day == 400 else dt.date(2020, 1, 1) + dt.timedelta(days=day)
            if (sym, date) not in seen:
                seen.add((sym, date))
                rows.append((sym, date, close))
        df = spark.createDataFrame([(s, d, c, c, c, c, c, 1) for s, d, c in rows], BAR_SCHEMA)
        got = with_indicators(df, ma_windows=(ma,), vol_window=vol).collect()
        expected = brute_force(rows, (ma,), vol)
        assert len(got) == len(rows)
        for r in got:
            e = expected[(r.symbol, r.date)]
            g = (r.return_1d, r[f"vol_{vol}d"], r[f"ma_{ma}"])
            assert all(approx(x, y) or (x is not None and y is not None and abs(x - y) <= 1e-9 * max(1.0, abs(y)))
                       for x, y in zip(g, e)), (r, e)

    check()
