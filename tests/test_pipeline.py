"""The daily job, its checks, the incremental jobs and the delivery stream.

Every ticker, folder and price below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from tickerlake import plans, sources
from tickerlake.operators import consolidate_bars
from tickerlake.plans import enriched_result
from tickerlake.streaming import apply_deliveries, start_delivery_stream
from tickerlake.streaming import read_table as read_stream_table

from .builders import STANDARD_HEADER, deliveries, listings, series_lines
from .compare import diff_rows

D = dt.date
T = dt.datetime

FOLDERS = [
    (1, D(2020, 3, 2), T(2020, 3, 2, 6)),
    (2, D(2020, 3, 20), T(2020, 3, 25, 6)),
    (3, D(2020, 3, 10), T(2020, 3, 11, 6)),
]


def files():
    return {
        (1, "AAA.csv"): series_lines(D(2020, 1, 1), [10 + i % 7 for i in range(40)]),
        (1, "007.csv"): series_lines(D(2020, 1, 15), [5, 6, None, 7, 0, 8, 9]),
        (1, "README.txt"): ["Daily price files."],
        # AAA restated from its start and extended; arrives after delivery 3.
        (2, "AAA.csv"): series_lines(D(2020, 1, 1), [11 + i % 5 for i in range(55)]),
        (2, "NEW.csv"): series_lines(D(2020, 2, 3), [1, 2, 3]),
        (3, "aaa.csv"): series_lines(D(2020, 1, 1), [20 + i % 3 for i in range(45)]),
        (3, "007.csv"): series_lines(D(2020, 1, 15), [5, 6, 6.5, 7, 1, 8, 9, 10]),
    }


@pytest.fixture()
def tables(spark):
    return deliveries(spark, FOLDERS, files())


@pytest.fixture()
def raw_listings(spark):
    return listings(spark, [{"symbol": "aaa", "listing_exchange": "N"}, {"symbol": "AAA"}, {"symbol": "007 "}])


def expected_enriched(tables, raw_listings):
    return enriched_result(tables, sources.ingest_listings(raw_listings)).collect()


def test_daily_job_publishes_and_reports(spark, tables, raw_listings, scratch):
    out = os.path.join(scratch, "out")
    run = plans.run_daily_job(spark, tables, raw_listings, out)
    got = run.output.collect()
    assert not diff_rows(got, expected_enriched(tables, raw_listings))
    assert {r.symbol for r in got} == {"AAA", "007", "NEW"}
    assert {"symbol=AAA", "symbol=007", "symbol=NEW"} <= set(os.listdir(out))
    summary = {r.symbol: r for r in run.reports.summary.collect()}
    aaa = [r for r in got if r.symbol == "AAA"]
    # AAA is listed twice (as 'aaa' and 'AAA'), so each of its bars appears twice.
    assert summary["AAA"].num_rows == len(aaa) == 2 * len({r.date for r in aaa})
    sample = run.reports.sample.collect()
    assert [r.symbol for r in sample] == ["007"] * 5
    assert sample[0].date == D(2020, 1, 15)
    assert spark.sql("SELECT count(*) AS n FROM prices_enriched").first().n == len(got)

    again = plans.run_daily_job(spark, tables, raw_listings, out).output.collect()
    assert not diff_rows(again, got)


def test_failed_checks_leave_earlier_output(spark, tables, raw_listings, scratch):
    out = os.path.join(scratch, "out")
    plans.run_daily_job(spark, tables, raw_listings, out)
    before = sorted(os.listdir(out))
    bad_header = deliveries(spark, FOLDERS[:1], {(1, "X.csv"): ["Date,Open", "2020-01-02,1"]})
    with pytest.raises(RuntimeError, match="X.csv"):
        plans.run_daily_job(spark, bad_header, raw_listings, out)
    bad_text = deliveries(spark, FOLDERS[:1], {(1, "X.csv"): [STANDARD_HEADER, "2020-01-02,1,1,1,x,1,1"]})
    with pytest.raises(RuntimeError, match="X.csv"):
        plans.run_daily_job(spark, bad_text, raw_listings, out)
    header_only = deliveries(spark, FOLDERS[:1], {(1, "X.csv"): [STANDARD_HEADER]})
    with pytest.raises(RuntimeError, match="no rows"):
        plans.run_daily_job(spark, header_only, raw_listings, out)
    with pytest.raises(RuntimeError, match="Symbol"):
        plans.run_daily_job(spark, tables, raw_listings.drop("symbol"), out)
    assert sorted(os.listdir(out)) == before


def test_custom_windows_without_defaults(spark, tables, raw_listings, scratch):
    run = plans.run_daily_job(spark, tables, raw_listings, os.path.join(scratch, "out"), ma_windows=(5,), vol_window=10)
    assert "ma_5" in run.output.columns and "vol_10d" in run.output.columns
    assert "daily_volatility" in run.reports.sample.columns
    assert run.reports.summary.count() == 3


def test_table_job(spark, tables, raw_listings, scratch):
    run = plans.run_daily_table_job(spark, tables, raw_listings, "daily_table_test", os.path.join(scratch, "tbl"))
    assert not diff_rows(run.output.collect(), expected_enriched(tables, raw_listings))


def test_partition_refresh_equals_full_run(spark, tables, raw_listings, scratch):
    out = os.path.join(scratch, "out")
    plans.run_daily_job(spark, tables.without([2]), raw_listings, out)
    untouched = sorted(os.listdir(os.path.join(out, "symbol=007")))
    refreshed = plans.refresh_partitions(spark, tables, 2, raw_listings, out)
    assert not diff_rows(refreshed.collect(), expected_enriched(tables, raw_listings))
    assert sorted(os.listdir(os.path.join(out, "symbol=007"))) == untouched


def test_upsert_laws(spark, tables, scratch):
    full = consolidate_bars(sources.ingest_bars(tables), tables).collect()
    for order in ([1, 2, 3], [2, 3, 1], [3, 1, 2]):
        path = os.path.join(scratch, "bars-" + "".join(map(str, order)))
        for d in order:
            plans.upsert_delivery(spark, path, tables, d)
        again = plans.upsert_delivery(spark, path, tables, order[-1])
        assert not diff_rows(again.collect(), full), order


def test_delivery_stream_resumes_after_stop(spark, tables, scratch):
    root = scratch
    full = consolidate_bars(sources.ingest_bars(tables), tables).collect()
    order = [1, 3, 2]

    def land(i, drop_id):
        tables.deliveries.where(F.col("drop_id") == drop_id).coalesce(1).write.parquet(f"{root}/manifests/{i:04d}")

    land(0, order[0])
    q = start_delivery_stream(spark, f"{root}/manifests/*", lambda: tables, f"{root}/table", f"{root}/ckpt")
    q.awaitTermination()
    first_only = consolidate_bars(sources.ingest_bars(tables.only([order[0]])), tables).collect()
    assert not diff_rows(read_stream_table(spark, f"{root}/table").collect(), first_only)
    land(1, order[1])
    land(2, order[2])
    q = start_delivery_stream(spark, f"{root}/manifests/*", lambda: tables, f"{root}/table", f"{root}/ckpt")
    q.awaitTermination()
    got = read_stream_table(spark, f"{root}/table")
    assert not diff_rows(got.collect(), full)
    # Replaying a delivery (as after a crash before the checkpoint commit) changes nothing.
    apply_deliveries(spark, tables, tables.deliveries.where(F.col("drop_id") == 1).select("drop_id"), f"{root}/table")
    assert not diff_rows(read_stream_table(spark, f"{root}/table").collect(), full)


def test_replay_restores_a_delivery_lost_in_a_stop(spark, tables, scratch):
    path = os.path.join(scratch, "bars")
    full = consolidate_bars(sources.ingest_bars(tables), tables).collect()
    plans.upsert_deliveries(spark, tables, tables.deliveries, path)
    # A stop after the old folder was removed and before the new one was moved in.
    os.rename(os.path.join(path, "drop_id=2"), os.path.join(scratch, "gone"))
    assert not diff_rows(plans.upsert_delivery(spark, path, tables, 2).collect(), full)


def test_stored_bars_outlive_their_delivery_row(spark, tables, scratch):
    path = os.path.join(scratch, "bars")
    full = consolidate_bars(sources.ingest_bars(tables), tables).collect()
    plans.upsert_deliveries(spark, tables, tables.without([3]).deliveries, path)
    assert not diff_rows(plans.upsert_delivery(spark, path, tables.only([3]), 3).collect(), full)


def test_unknown_delivery_is_an_error(spark, tables, scratch):
    with pytest.raises(RuntimeError, match="no delivery 99"):
        plans.upsert_delivery(spark, os.path.join(scratch, "bars"), tables, 99)


def test_stream_sees_deliveries_that_land_after_its_start(spark, tables, scratch):
    opened = iter([tables.only([1]), tables])
    tables.deliveries.where("drop_id = 1").coalesce(1).write.parquet(f"{scratch}/manifests/0")
    tables.deliveries.where("drop_id = 2").coalesce(1).write.parquet(f"{scratch}/manifests/1")
    query = start_delivery_stream(
        spark, f"{scratch}/manifests/*", lambda: next(opened), f"{scratch}/table", f"{scratch}/checkpoint"
    )
    query.awaitTermination()
    assert {r.drop_id for r in read_stream_table(spark, f"{scratch}/table").collect()} == {1, 2}


def test_stream_takes_a_backlog_at_once(spark, tables, scratch):
    opened = []
    for drop_id in (1, 2, 3):
        tables.deliveries.where(F.col("drop_id") == drop_id).coalesce(1).write.parquet(f"{scratch}/manifests/{drop_id}")
    query = start_delivery_stream(
        spark, f"{scratch}/manifests/*", lambda: opened.append(1) or tables, f"{scratch}/table", f"{scratch}/checkpoint"
    )
    query.awaitTermination()
    assert len(opened) == 1
    full = consolidate_bars(sources.ingest_bars(tables), tables).collect()
    assert not diff_rows(read_stream_table(spark, f"{scratch}/table").collect(), full)


def test_rerun_after_a_stopped_write_gives_one_clean_output(spark, tables, raw_listings, scratch):
    out = os.path.join(scratch, "out")
    clean = plans.run_daily_job(spark, tables, raw_listings, out).output.collect()
    # Leftovers of a run stopped part-way: an uncommitted task folder and a stray partition.
    os.makedirs(os.path.join(out, "_temporary", "0", "task"))
    stray = os.path.join(out, "symbol=GONE")
    os.makedirs(stray)
    with open(os.path.join(stray, "part-00000.parquet"), "wb") as fh:
        fh.write(b"not parquet")
    again = plans.run_daily_job(spark, tables, raw_listings, out).output.collect()
    assert not diff_rows(again, clean)
    assert not os.path.exists(stray) and not os.path.exists(os.path.join(out, "_temporary"))


def test_many_bad_headers_are_counted(spark):
    files = {(1, f"B{i:02d}.csv"): ["Date,Open"] for i in range(25)}
    t = deliveries(spark, FOLDERS[:1], files)
    with pytest.raises(RuntimeError, match="25 problems") as error:
        sources.ingest_bars(t)
    listed = spark.read.text(re.search(r"all listed in (\S+),", str(error.value)).group(1)).collect()
    assert {name for _, name in files} == {re.search(r"B\d+\.csv", row.value).group() for row in listed}


def test_listings_with_only_symbol(spark, tables, scratch):
    only_symbol = listings(spark, [{"symbol": "aaa"}]).select("symbol")
    run = plans.run_daily_job(spark, tables, only_symbol, os.path.join(scratch, "out"))
    assert run.output.columns == ["symbol", "date", "open", "high", "low", "close", "adj_close", "volume",
                                  "return_1d", "vol_20d", "ma_20", "ma_50"]
    assert run.reports.summary.count() == 3


def test_single_delivery_filter_reaches_the_scan(spark, data_dir):
    t = sources.read_deliveries(spark, os.path.join(data_dir, "sf0.001"))
    plan = sources.ingest_bars(t.only([7100000002]), validate=False)._jdf.queryExecution().executedPlan().toString()
    scans = [x for x in plan.split("PushedFilters: [")[1:] if "line_no" in x.split("]")[0]]
    assert scans and all("EqualTo(drop_id,7100000002)" in x.split("]")[0] for x in scans)
