"""Jobs over the generated tables against reference SQL run in DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from tickerlake import jobs
from tickerlake import reference_sql as R
from tickerlake.analysis import reference_sql as A

from .compare import diff_rows

RAW_TABLES = ("deliveries", "price_files", "price_lines", "listings")

CASES = {
    "bars_ingest": R.INGESTED_BARS_SQL,
    "bars_consolidated": R.CONSOLIDATED_BARS_SQL,
    "listings_ingest": R.INGESTED_LISTINGS_SQL,
    "indicators_custom_windows": R.INDICATORS_SQL,
    "daily_return": R.DAILY_RETURN_SQL,
    "enriched_bars": R.ENRICHED_BARS_SQL,
    "attach_listings": R.ATTACHED_LISTINGS_SQL,
    "symbol_summary": R.SYMBOL_SUMMARY_SQL,
    "sql_reports": R.SYMBOL_SUMMARY_SQL,
    "bars_file_discovery": R.FILE_DISCOVERY_SQL,
    "bars_symbol_from_file": R.FILE_SYMBOLS_SQL,
    "delivery_manifest": R.DELIVERY_MANIFEST_SQL,
    "late_deliveries": R.LATE_DELIVERIES_SQL,
    "unlisted_symbols": R.UNLISTED_SYMBOLS_SQL,
    "listings_without_bars": R.LISTINGS_WITHOUT_BARS_SQL,
    "duplicate_listings": R.DUPLICATE_LISTINGS_SQL,
    "gap_report": R.GAP_REPORT_SQL,
    "duplicate_bar_report": R.DUPLICATE_BAR_REPORT_SQL,
    "restated_history_diff": R.RESTATED_HISTORY_SQL,
    "parquet_roundtrip": R.ENRICHED_BARS_SQL,
    "summary_from_parquet": R.SYMBOL_SUMMARY_SQL,
    "daily_etl_run": R.ENRICHED_BARS_SQL,
    "check_bar_headers": R.HEADER_CHECKS_SQL,
    "bars_header_variants": R.HEADER_VARIANTS_SQL,
    "file_quality_report": R.FILE_QUALITY_SQL,
    "dataset_profile": R.DATASET_PROFILE_SQL,
    "listing_symbol_whitespace": R.LISTING_WHITESPACE_SQL,
    "summary_by_exchange": R.SUMMARY_BY_EXCHANGE_SQL,
    "latest_indicators": R.LATEST_INDICATORS_SQL,
    "volatility_top_k": R.VOLATILITY_TOP_K_SQL,
    "ordered_sample": R.ORDERED_SAMPLE_SQL,
    "price_jump_report": R.PRICE_JUMPS_SQL,
    "enriched_parquet_write": R.PARTITION_ROWS_SQL,
    "correlated_peers": A.CORRELATED_PEERS_SQL,
    "bars_version_history": A.BAR_VERSIONS_SQL,
    "ma_crossover_backtest": A.CROSSOVER_TRADES_SQL,
    "ticker_risk_report": A.RISK_REPORT_SQL,
    "exchange_daily_index": A.EXCHANGE_INDEX_SQL,
    "monthly_bars": A.MONTHLY_BARS_SQL,
}


def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.exists(os.path.join(path, "price_lines.parquet")):
        pytest.skip(f"no delivery tables in {path}")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    got = getattr(jobs, name)(spark, folder).collect()
    expected = _duck(folder).execute(CASES[name]).fetchall()
    assert not diff_rows(got, expected)
