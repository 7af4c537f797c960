"""Reading delivery folders of real CSV files gives the same tables and bars.

Every ticker, folder and price below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tickerlake import sources
from tickerlake.operators import consolidate_bars

from .builders import STANDARD_HEADER, deliveries
from .compare import diff_rows

D = dt.date

FILES = {
    "AAA.csv": [STANDARD_HEADER, "2020-01-02,1,2,0.5,1.5,1.5,100", "2020-01-03,2,3,1,2.5,2.5,200"],
    "brk.b.CSV": ["Date,Close,High,Low,Open,Volume,Adj_Close", "2020-01-02,10,11,9,9.5,50,10"],
    "c d#.csv": [STANDARD_HEADER, "2020-01-02,1,1,1,1,1,1", "", "2020-01-06,,,,,,"],
    "e+f.Csv": ["date,open,high,low,close,adj_close,volume"],
    "README.txt": ["Daily price files for a made-up day."],
    "PART.csv.tmp": [],
}


def write_folder(root, files):
    os.makedirs(root)
    for name, lines in files.items():
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))


def test_folder_reads_like_tables(spark, scratch):
    folder = os.path.join(scratch, "incoming", "batch-1")
    write_folder(folder, FILES)
    write_folder(os.path.join(folder, "older"), {"ZZZ.csv": [STANDARD_HEADER, "2020-01-02,1,1,1,1,1,1"]})
    got = sources.read_delivery_folder(spark, folder, 7, D(2020, 1, 10))
    want = deliveries(spark, [(7, D(2020, 1, 10), None)], {(7, k): v for k, v in FILES.items()})
    assert not diff_rows(
        got.files.select("drop_id", "file_name", "byte_size").collect(),
        want.files.select("drop_id", "file_name", "byte_size").collect(),
    )
    # Blank lines of a file are skipped; the others keep their numbers.
    want = sources.Deliveries(want.deliveries, want.files, want.lines.where("line != ''"))
    price_lines = want.lines.where(~want.lines.file_name.isin("README.txt"))
    assert not diff_rows(got.lines.collect(), price_lines.collect())
    bars = sources.ingest_bars(got).collect()
    assert {r.symbol for r in bars} == {"AAA", "BRK.B", "C D#"}
    assert not diff_rows(bars, sources.ingest_bars(want).collect())


def test_zero_byte_price_file_fails_the_header_check(spark, scratch):
    folder = os.path.join(scratch, "d")
    write_folder(folder, {"AAA.csv": [STANDARD_HEADER], "EMPTY.csv": []})
    t = sources.read_delivery_folder(spark, folder, 1, D(2020, 1, 10))
    assert {r.file_name: r.byte_size for r in t.files.collect()}["EMPTY.csv"] == 0
    with pytest.raises(RuntimeError, match="EMPTY.csv"):
        sources.ingest_bars(t)


def test_several_folders_merge(spark, scratch):
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    write_folder(a, {"AAA.csv": [STANDARD_HEADER, "2020-01-02,1,1,1,1,1,1", "2020-01-03,2,2,2,2,2,2"]})
    write_folder(b, {"aaa.csv": [STANDARD_HEADER, "2020-01-03,3,3,3,3,3,3"]})
    t = sources.read_delivery_folders(spark, [(a, 1, D(2020, 1, 5)), (b, 2, D(2020, 1, 6))])
    got = {(r.date, r.close) for r in consolidate_bars(sources.ingest_bars(t), t).collect()}
    assert got == {(D(2020, 1, 2), 1.0), (D(2020, 1, 3), 3.0)}


def test_missing_folder_is_an_error(spark, scratch):
    with pytest.raises(RuntimeError, match="absent"):
        sources.read_delivery_folder(spark, os.path.join(scratch, "absent"), 1, D(2020, 1, 1))


def test_scan_count_does_not_grow_with_files(spark, scratch):
    def scans(n):
        folder = os.path.join(scratch, f"f{n}")
        write_folder(folder, {f"T{i}.csv": [STANDARD_HEADER, "2020-01-02,1,1,1,1,1,1"] for i in range(n)})
        plan = sources.ingest_bars(sources.read_delivery_folder(spark, folder, 1, D(2020, 1, 3)), validate=False)
        return plan._jdf.queryExecution().executedPlan().toString().count("FileScan")

    assert scans(2) == scans(12)


def test_folder_names_with_odd_characters(spark, scratch):
    folder = os.path.join(scratch, "drop dir#1", "a+b")
    write_folder(folder, {"x y.csv": [STANDARD_HEADER, "2020-01-02,1,1,1,1,1,1"]})
    t = sources.read_delivery_folder(spark, folder, 4, D(2020, 1, 3))
    assert [(r.drop_id, r.file_name, r.line_no) for r in t.lines.collect()] == [(4, "x y.csv", 1), (4, "x y.csv", 2)]
    assert [r.symbol for r in sources.ingest_bars(t).collect()] == ["X Y"]


def test_folder_without_price_files_is_an_error(spark, scratch):
    folder = os.path.join(scratch, "no-prices")
    write_folder(folder, {"README.txt": ["Nothing delivered today."]})
    t = sources.read_delivery_folder(spark, folder, 9, D(2020, 1, 3))
    with pytest.raises(RuntimeError, match="no-prices"):
        sources.ingest_bars(t)


def test_command_line_launcher(spark, scratch):
    from tickerlake.__main__ import main

    folder = os.path.join(scratch, "drop")
    write_folder(folder, FILES)
    listings_file = os.path.join(scratch, "listings.csv")
    with open(listings_file, "w", encoding="utf-8") as fh:
        fh.write("Symbol,ETF,Listing Exchange\naaa,N,Q\n")
    out = os.path.join(scratch, "out")
    run = main(
        ["--prices-folder", folder, "--drop-date", "2020-01-10", "--listings-file", listings_file,
         "--output", out, "--ma-windows", "2", "--vol-window", "3"],
        spark,
    )
    assert {r.symbol for r in run.output.collect()} == {"AAA", "BRK.B", "C D#"}
    assert "ma_2" in run.output.columns and "vol_3d" in run.output.columns
    assert run.reports.summary.count() == 3
    with pytest.raises(SystemExit):
        main(["--prices-folder", folder, "--output", out], spark)


def test_byte_order_mark_is_not_part_of_the_header(spark, scratch):
    folder = os.path.join(scratch, "bom")
    os.makedirs(folder)
    with open(os.path.join(folder, "BOM.csv"), "w", encoding="utf-8-sig", newline="") as fh:
        fh.write(STANDARD_HEADER + "\r\n2020-01-02,1,1,1,1,1,1\r\n")
    t = sources.read_delivery_folder(spark, folder, 1, D(2020, 1, 3))
    assert [r.line for r in t.lines.orderBy("line_no").collect()] == [STANDARD_HEADER, "2020-01-02,1,1,1,1,1,1"]
    assert [r.close for r in sources.ingest_bars(t).collect()] == [1.0]


def test_blank_lines_add_no_bars(spark, scratch):
    folder = os.path.join(scratch, "d")
    bars = ["2020-01-02,1,1,1,1,1,1", "", " \r", "2020-01-03,1,1,1,2,2,1"]
    write_folder(folder, {"AAA.csv": ["", "\r", STANDARD_HEADER, *bars, "", ""]})
    got = sources.ingest_bars(sources.read_delivery_folder(spark, folder, 1, D(2020, 1, 10))).collect()
    assert sorted((row.date, row.close) for row in got) == [(D(2020, 1, 2), 1.0), (D(2020, 1, 3), 2.0)]


def test_price_file_with_an_unreadable_name_is_an_error(spark, tmp_path):
    for name in ("AA.csv", "_BB.csv"):
        (tmp_path / name).write_text("Date,Open,High,Low,Close,Adj Close,Volume\n")
    with pytest.raises(RuntimeError, match="_BB.csv"):
        sources.read_delivery_folder(spark, str(tmp_path), 1, dt.date(2020, 1, 2))
