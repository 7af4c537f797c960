"""Listings reading and the Parquet / catalog sinks.

Every ticker, name and folder below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tickerlake import sinks, sources
from tickerlake.operators import attach_listings
from tickerlake.schema import enriched_columns

from .builders import listings

D = dt.date


def test_listings_keep_text_and_upper_case_symbol(spark):
    raw = listings(
        spark,
        [
            {"symbol": "abc ", "security_name": "Name, With Comma ", "market_category": " ", "round_lot_size": "100"},
            {"symbol": "Xyz", "round_lot_size": None, "financial_status": None},
        ],
    )
    rows = sources.ingest_listings(raw).collect()
    assert [r.symbol for r in rows] == ["ABC ", "XYZ"]
    assert rows[0].security_name == "Name, With Comma " and rows[0].market_category == " "
    assert rows[0].round_lot_size == 100.0 and rows[1].round_lot_size is None
    assert "nasdaq_traded" not in sources.ingest_listings(raw).columns


def test_listings_checks(spark):
    raw = listings(spark, [{"symbol": "A"}])
    with pytest.raises(RuntimeError, match="Symbol"):
        sources.ingest_listings(raw.drop("symbol"))
    with pytest.raises(RuntimeError, match="no data rows"):
        sources.ingest_listings(raw.where(F.lit(False)))


def test_listings_file_with_some_columns(spark, scratch):
    path = os.path.join(scratch, "listings.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Symbol,Nasdaq Traded,ETF,Security Name,Unknown Column\n")
        fh.write('aa,Y,N,"Alpha, Inc. ",x\n')
        fh.write("BB,Y,Y,,y\n")
        fh.write("BB,Y,Y,,y\n")
    out = sources.ingest_listings(sources.read_listings_file(spark, path))
    assert out.columns == ["symbol", "security_name", "is_etf"]
    assert [tuple(r) for r in out.collect()] == [("AA", "Alpha, Inc. ", "N"), ("BB", None, "Y"), ("BB", None, "Y")]


def test_listings_file_needs_symbol(spark, scratch):
    path = os.path.join(scratch, "nosym.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("symbol,ETF\nA,N\n")
    with pytest.raises(RuntimeError, match="Symbol"):
        sources.read_listings_file(spark, path)


def enriched_rows(spark, symbols):
    cols = enriched_columns()
    rows = []
    for i, s in enumerate(symbols):
        rows.append(
            (s, D(2020, 1, 1 + i), 1.0, 2.0, 0.5, 1.5, 1.5, 10, None, None, 1.5, 1.5, "Name", "Q", " ", "N", 100.0, "N", None, s, s, "N")
        )
    from tickerlake.schema import enriched_schema

    return spark.createDataFrame(rows, enriched_schema()).select(*cols)


def test_profile_counts_the_joined_rows(spark, data_dir, monkeypatch):
    from tickerlake import jobs

    folder = os.path.join(data_dir, "odd")
    counts = {r.stage: r.rows for r in jobs.dataset_profile(spark, folder).collect()}
    assert counts["enriched"] == jobs.enriched_bars(spark, folder).count()
    # A join that loses the unlisted tickers must show in the count.
    monkeypatch.setattr(jobs, "enrich_bars", lambda bars, listings: bars.join(listings, "symbol"))
    broken = {r.stage: r.rows for r in jobs.dataset_profile(spark, folder).collect()}
    assert broken["ingested"] == counts["ingested"] and broken["enriched"] < counts["enriched"]


def test_stored_listings_without_symbol_are_rejected(spark, scratch):
    listings(spark, [{"symbol": "A"}]).drop("symbol").write.parquet(f"{scratch}/listings.parquet")
    with pytest.raises(RuntimeError, match="Symbol"):
        sources.ingest_listings(sources.read_raw_listings(spark, scratch))
