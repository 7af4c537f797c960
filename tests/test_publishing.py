"""Publishing in one step, withdrawing deliveries and reading the stored history.

Every ticker, folder and price below is made up for the tests.
"""

from __future__ import annotations

import os

import pytest

from tickerlake import plans, sources

from .builders import STANDARD_HEADER, deliveries
from .compare import diff_rows
from .test_pipeline import FOLDERS, D, expected_enriched, files, raw_listings, tables  # noqa: F401


def contents(path: str) -> dict:
    return {name: sorted(os.listdir(os.path.join(path, name))) for name in os.listdir(path) if name.startswith("symbol=")}


def test_daily_job_reads_the_line_text_once(spark, tables, raw_listings, scratch):  # noqa: F811
    plan = plans.enriched_result(tables, sources.ingest_listings(raw_listings))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(line") == 1


def test_bad_text_keeps_the_old_output(spark, tables, raw_listings, scratch):  # noqa: F811
    out = os.path.join(scratch, "out")
    plans.run_daily_job(spark, tables, raw_listings, out)
    before = contents(out)
    bad = deliveries(spark, FOLDERS, files() | {(3, "X.csv"): [STANDARD_HEADER, "2020-01-02,1,1,1,abc,1,1"]})
    with pytest.raises(RuntimeError, match="X.csv .delivery 3. line 2"):
        plans.run_daily_job(spark, bad, raw_listings, out)
    assert contents(out) == before


def test_withdrawal_equals_a_run_without_the_delivery(spark, tables, raw_listings, scratch):  # noqa: F811
    out = os.path.join(scratch, "out")
    plans.run_daily_job(spark, tables, raw_listings, out)
    before = contents(out)
    for unknown, match in ((99, "no delivery 99"), (None, "no delivery")):
        with pytest.raises(RuntimeError, match=match):
            plans.withdraw_delivery(spark, tables, unknown, raw_listings, out)
    with pytest.raises(RuntimeError, match="no bars would remain"):
        plans.withdraw_delivery(spark, tables.only([2]), 2, raw_listings, out)
    assert contents(out) == before

    got = plans.withdraw_delivery(spark, tables, 2, raw_listings, out).collect()
    assert not diff_rows(got, expected_enriched(tables.without([2]), raw_listings))
    after = contents(out)
    assert set(after) == {"symbol=AAA", "symbol=007"} and after["symbol=007"] == before["symbol=007"]
    again = plans.withdraw_delivery(spark, tables, 2, raw_listings, out).collect()
    assert not diff_rows(again, got)

    # Applying it again restores the output; two withdrawals give the same in either order.
    restored = plans.refresh_partitions(spark, tables, 2, raw_listings, out).collect()
    assert not diff_rows(restored, expected_enriched(tables, raw_listings))
    for first, second in ((2, 3), (3, 2)):
        plans.run_daily_job(spark, tables, raw_listings, out)
        plans.withdraw_delivery(spark, tables, first, raw_listings, out)
        got = plans.withdraw_delivery(spark, tables.without([first]), second, raw_listings, out).collect()
        assert not diff_rows(got, expected_enriched(tables.only([1]), raw_listings))


def values(rows) -> list[tuple]:
    return [tuple(row[name] for name in ("symbol", "date", "open", "high", "low", "close", "adj_close", "volume")) for row in rows]


def test_versions_follow_changes_only(spark):
    def file(*closes):
        return [STANDARD_HEADER, *(f"2020-01-02,,,,{close},," for close in closes)]

    days = [(n, D(2020, 2, n), None) for n in range(1, 6)]
    closes = {1: [5], 2: [5], 3: [6, 7], 4: [5], 5: [""]}
    known = deliveries(spark, days, {(n, "A.csv"): file(*own) for n, own in closes.items()})
    from tickerlake.operators import bar_versions

    rows = bar_versions(sources.ingest_bars(known), known).orderBy("version").collect()
    assert [(r.version, r.close, r.from_drop_id, r.to_drop_id) for r in rows] == [
        (1, 5.0, 1, 3), (2, 7.0, 3, 4), (3, 5.0, 4, 5), (4, None, 5, None),
    ]
