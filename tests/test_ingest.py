"""Reading deliveries: discovery, headers, typing, quarantine and merging.

Every ticker, folder and price below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tickerlake import sources
from tickerlake.operators import consolidate_bars, duplicate_bars, restated_bars
from tickerlake.plans import file_quality_report, late_deliveries

from .builders import STANDARD_HEADER, deliveries

D = dt.date
T = dt.datetime

FOLDERS = [(1, D(2020, 1, 10), T(2020, 1, 10, 6)), (2, D(2020, 1, 20), T(2020, 1, 20, 6))]


def good_files():
    return {
        (1, "AAA.csv"): [STANDARD_HEADER, "2020-01-02,1,2,0.5,1.5,1.5,100", "2020-01-03,2,3,1,2.5,2.5,200"],
        # Reordered columns and the other adjusted-close spelling.
        (1, "bbb.b.CSV"): ["Date,Close,High,Low,Open,Volume,Adj_Close", "2020-01-02,10,11,9,9.5,50,10"],
        # Lower-case header, an empty close, an empty volume and a repeated line.
        (1, "CC+.Csv"): [
            "date,open,high,low,close,adj_close,volume",
            "2020-01-02,5,5,5,,5,",
            "2020-01-03,6,6,6,6,6,7",
            "2020-01-03,6,6,6,6,6,7",
        ],
        (1, "README.txt"): ["Daily price files."],
        (1, "AAA.csv.tmp"): [],
        # Header only.
        (2, "DDD.csv"): [STANDARD_HEADER],
        # AAA restated: 2020-01-03 changes, 2020-01-06 is new.
        (2, "AAA.csv"): [STANDARD_HEADER, "2020-01-03,2,3,1,2.4,2.4,200", "2020-01-06,3,3,3,3,3,300"],
        # A case twin of AAA.csv in the same folder, same content.
        (2, "aaa.csv"): [STANDARD_HEADER, "2020-01-03,2,3,1,2.4,2.4,200", "2020-01-06,3,3,3,3,3,300"],
    }


@pytest.fixture()
def tables(spark):
    return deliveries(spark, FOLDERS, good_files())


def test_discovery_and_symbols(tables):
    listing = {(r.drop_id, r.file_name): r.symbol for r in sources.file_listing(tables).collect()}
    assert listing == {
        (1, "AAA.csv"): "AAA",
        (1, "bbb.b.CSV"): "BBB.B",
        (1, "CC+.Csv"): "CC+",
        (2, "DDD.csv"): "DDD",
        (2, "AAA.csv"): "AAA",
        (2, "aaa.csv"): "AAA",
    }
    names = {r.file_name: r.symbol for r in sources.file_symbols(tables.files).collect()}
    assert names["aaa.csv"] == names["AAA.csv"] == "AAA"
    assert "README.txt" not in names and "AAA.csv.tmp" not in names


def test_ingest_types_by_each_header(tables):
    rows = {(r.drop_id, r.file_name, r.line_no): r for r in sources.ingest_bars(tables).collect()}
    assert len(rows) == 2 + 1 + 3 + 2 + 2
    b = rows[(1, "bbb.b.CSV", 2)]
    assert (b.symbol, b.date, b.open, b.high, b.low, b.close, b.adj_close, b.volume) == (
        "BBB.B", D(2020, 1, 2), 9.5, 11.0, 9.0, 10.0, 10.0, 50
    )
    c = rows[(1, "CC+.Csv", 2)]
    assert c.close is None and c.volume is None and c.open == 5.0


def test_ingest_rejects_bad_text(spark):
    files = {(1, "AAA.csv"): [STANDARD_HEADER, "2020-01-02,1,2,0.5,1.5,1.5,100.0"]}
    t = deliveries(spark, FOLDERS[:1], files)
    with pytest.raises(Exception, match="AAA.csv"):
        sources.ingest_bars(t).collect()


@pytest.mark.parametrize(
    "header, missing, repeated",
    [
        ("DATE,Open,High,Low,Close,Adj Close,Volume", ["date"], []),
        ("Date,Open,High,Low,Close,Adj Close", ["volume"], []),
        ("Date,Open,High,Low,Close,Adj Close,Adj_Close,Volume", [], ["adj_close"]),
    ],
)
def test_header_check_names_the_file(spark, header, missing, repeated):
    files = {(1, "BAD.csv"): [header, "2020-01-02,1,2,3,4,5,6"], (1, "OK.csv"): [STANDARD_HEADER]}
    t = deliveries(spark, FOLDERS[:1], files)
    checks = {r.file_name: r for r in sources.check_bar_headers(t).collect()}
    assert checks["BAD.csv"].missing == missing and checks["BAD.csv"].repeated == repeated
    assert not checks["BAD.csv"].ok and checks["OK.csv"].ok
    with pytest.raises(RuntimeError, match="BAD.csv"):
        sources.ingest_bars(t)


def test_zero_byte_price_file_lacks_all_columns(spark):
    t = deliveries(spark, FOLDERS[:1], {(1, "EMPTY.csv"): [], (1, "OK.csv"): [STANDARD_HEADER]})
    row = [r for r in sources.check_bar_headers(t).collect() if r.file_name == "EMPTY.csv"][0]
    assert row.missing == ["date", "open", "high", "low", "close", "adj_close", "volume"]
    assert row.repeated == [] and row.extra == [] and not row.ok


def test_extra_fields_listed_in_file_order(spark):
    t = deliveries(spark, FOLDERS[:1], {(1, "X.csv"): ["Note," + STANDARD_HEADER + ",Split,Note"]})
    row = sources.check_bar_headers(t).first()
    assert row.extra == ["Note", "Split", "Note"] and row.ok


def test_delivery_without_price_file_is_an_error(spark):
    t = deliveries(spark, FOLDERS, {(1, "AAA.csv"): [STANDARD_HEADER], (2, "README.txt"): ["x"]})
    with pytest.raises(RuntimeError, match="incoming/2020-01-20/batch-2"):
        sources.ingest_bars(t)


def test_quarantine_sets_aside_bad_lines(spark):
    files = {
        (1, "AAA.csv"): [
            STANDARD_HEADER,
            "2020-01-02,1,2,0.5,1.5,1.5,100",
            "2020-02-30,1,2,0.5,1.5,1.5,100",
            "2020-01-03,null,2,0.5,1.5,1.5,100",
            "2020-01-06,1,2,0.5,1.5,1.5,1.5e2",
            "2020-01-07,-1.5e-3,+2.,.5,1.5,1.5,-7",
        ],
        (1, "BAD.csv"): ["Date,Open", "2020-01-02,1"],
    }
    t = deliveries(spark, FOLDERS[:1], files)
    q = {(r.file_name, r.line_no): r.reason for r in sources.quarantine_lines(t).collect()}
    assert q == {("AAA.csv", 3): "value", ("AAA.csv", 4): "value", ("AAA.csv", 5): "value", ("BAD.csv", 2): "header"}
    clean = sources.clean_bars(t).collect()
    assert sorted(r.line_no for r in clean) == [2, 6]
    assert [r.open for r in clean if r.line_no == 6] == [-0.0015]


def test_consolidation_latest_delivery_wins(tables):
    bars = consolidate_bars(sources.ingest_bars(tables), tables)
    got = {(r.symbol, r.date): (r.close, r.drop_id) for r in bars.collect()}
    assert got[("AAA", D(2020, 1, 2))] == (1.5, 1)
    assert got[("AAA", D(2020, 1, 3))] == (2.4, 2)
    assert got[("AAA", D(2020, 1, 6))] == (3.0, 2)
    assert got[("CC+", D(2020, 1, 3))] == (6.0, 1)
    assert len(got) == 6
    plan = bars._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan


def test_late_delivery_does_not_overwrite_newer_bars(spark):
    # Delivery 2 is for a later day but arrives first; delivery 1 still loses.
    folders = [(1, D(2020, 1, 10), T(2020, 1, 25)), (2, D(2020, 1, 20), T(2020, 1, 21))]
    files = {
        (1, "AAA.csv"): [STANDARD_HEADER, "2020-01-03,1,1,1,1,1,1"],
        (2, "AAA.csv"): [STANDARD_HEADER, "2020-01-03,2,2,2,2,2,2"],
    }
    t = deliveries(spark, folders, files)
    assert [r.close for r in consolidate_bars(sources.ingest_bars(t), t).collect()] == [2.0]
    late = late_deliveries(t.deliveries).collect()
    assert [(r.drop_id, r.overtaken_by) for r in late] == [(1, 1)]


def test_restated_and_duplicate_reports(tables):
    bars = sources.ingest_bars(tables)
    restated = restated_bars(bars, tables.deliveries).collect()
    assert [(r.symbol, r.date, r.first_drop_id, r.last_drop_id, r.first_close, r.last_close) for r in restated] == [
        ("AAA", D(2020, 1, 3), 1, 2, 2.5, 2.4)
    ]
    dups = {(r.drop_id, r.symbol, r.date): (r.lines, r.versions, r.files) for r in duplicate_bars(bars).collect()}
    assert dups == {
        (1, "CC+", D(2020, 1, 3)): (2, 1, 1),
        (2, "AAA", D(2020, 1, 3)): (2, 1, 2),
        (2, "AAA", D(2020, 1, 6)): (2, 1, 2),
    }


def test_file_quality_report(spark):
    files = {
        (1, "Q.csv"): [
            STANDARD_HEADER,
            "2020-01-03,1,1,1,1,1,1",
            "2020-01-02,1,1,1,0,1,",
            "2020-01-02,1,1,1,0,1,",
            "2020-01-06,,,,,,5",
        ],
        (1, "H.csv"): [STANDARD_HEADER],
    }
    t = deliveries(spark, FOLDERS[:1], files)
    rows = {r.file_name: r for r in file_quality_report(t).collect()}
    q = rows["Q.csv"]
    assert (q.data_lines, q.empty_price_rows, q.null_close, q.zero_close, q.null_volume) == (4, 1, 1, 2, 2)
    assert (q.repeated_lines, q.out_of_order, q.first_date, q.last_date) == (1, 1, D(2020, 1, 2), D(2020, 1, 6))
    h = rows["H.csv"]
    assert (h.data_lines, h.repeated_lines, h.first_date) == (0, 0, None)


def test_delivery_manifest(tables):
    m = {r.drop_id: r for r in sources.delivery_manifest(tables).collect()}
    assert (m[1].price_files, m[1].other_files, m[1].empty_files, m[1].data_lines, m[1].symbols) == (3, 2, 1, 6, 3)
    assert (m[2].price_files, m[2].other_files, m[2].data_lines, m[2].symbols) == (3, 0, 4, 2)


def test_header_variants(tables):
    v = {r.header: r for r in sources.header_variants(tables).collect()}
    assert v[STANDARD_HEADER].files == 4 and v[STANDARD_HEADER].data_lines == 6
    r = v["Date,Close,High,Low,Open,Volume,Adj_Close"]
    assert r.mapped == ["date", "close", "high", "low", "open", "volume", "adj_close"] and r.valid


def test_late_deliveries_match_pairwise_count(spark):
    # Arrival times drawn so that many deliveries overtake each other.
    folders = [(i, D(2020, 1, 1) + dt.timedelta(days=i // 3), T(2020, 3, 1) + dt.timedelta(hours=(i * 37) % 23)) for i in range(1, 40)]
    folders.append((99, D(2020, 1, 5), None))
    t = deliveries(spark, folders, {(i, "A.csv"): [STANDARD_HEADER] for i, _, _ in folders})
    got = {r.drop_id: r.overtaken_by for r in late_deliveries(t.deliveries).collect()}
    expected = {}
    for a in folders:
        if a[2] is None:
            continue
        n = sum(1 for b in folders if b[2] is not None and (b[1], b[0]) > (a[1], a[0]) and b[2] < a[2])
        if n:
            expected[a[0]] = n
    assert got == expected


def test_ingest_scan_keeps_filters_at_the_source(tables, spark, data_dir):
    t = sources.read_deliveries(spark, f"{data_dir}/sf0.001")
    plan = sources.ingest_bars(t)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(line_no), GreaterThan(line_no,1)" in plan
    assert "BroadcastHashJoin" in plan


def test_ingest_succeeds_without_quarantined_lines(spark):
    files = {
        (1, "AAA.csv"): [STANDARD_HEADER, "2020-01-02,1,2,0.5,1.5,1.5,100", "2020-01-03,x,2,0.5,1.5,1.5,100"],
        (1, "BBB.csv"): [STANDARD_HEADER, "2020-01-02,1,1,1,1,1,1e3", "2020-01-03,1,1,1,1,1,7"],
    }
    t = deliveries(spark, FOLDERS[:1], files)
    bad = sources.quarantine_lines(t).select("drop_id", "file_name", "line_no")
    kept = t.lines.join(bad, ["drop_id", "file_name", "line_no"], "left_anti")
    from tickerlake.sources import Deliveries

    rows = sources.ingest_bars(Deliveries(t.deliveries, t.files, kept)).collect()
    assert sorted((r.file_name, r.line_no) for r in rows) == [("AAA.csv", 2), ("BBB.csv", 3)]
    assert sorted((r.file_name, r.line_no) for r in sources.clean_bars(t).collect()) == [("AAA.csv", 2), ("BBB.csv", 3)]
