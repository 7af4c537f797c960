"""Ready-to-run jobs over a folder of raw delivery tables.

Each function takes a `SparkSession` and the folder holding the raw tables
(`deliveries.parquet`, `price_files.parquet`, `price_lines.parquet`,
`listings.parquet`) and returns a lazy DataFrame. Jobs that publish output
write it under a fresh folder inside the session's shared scratch root
(`spark.checkpoint.dir`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import analysis, plans, sinks, sources
from .operators import (
    attach_listings as _attach,
    consolidate_bars,
    duplicate_bars,
    enrich_bars,
    restated_bars,
    with_indicators,
    with_moving_averages,
    with_return,
    with_volatility,
)
from .operators.indicators import require_columns
from .schema import BAR_COLUMNS, enriched_columns
from .session import new_scratch_dir
from .sources import Deliveries, read_deliveries, read_raw_listings

DEFAULT_TABLE = "prices_enriched"


def _tables(spark: SparkSession, folder: str) -> Deliveries:
    return read_deliveries(spark, folder)


def _listings(spark: SparkSession, folder: str) -> DataFrame:
    return sources.ingest_listings(read_raw_listings(spark, folder))


def _consolidated(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return consolidate_bars(sources.ingest_bars(t), t)


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    return enrich_bars(_consolidated(spark, folder), _listings(spark, folder))


# -- ingest -----------------------------------------------------------------


def bars_file_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Price files of every delivery folder with folder, trading day, ticker and size."""
    return sources.file_listing(_tables(spark, folder))


def bars_symbol_from_file(spark: SparkSession, folder: str) -> DataFrame:
    """The ticker each distinct price file name carries (case twins share one)."""
    return sources.file_symbols(_tables(spark, folder).files)


def bars_header_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Header spellings and column orders in use, their mapping and how many files and lines use each."""
    return sources.header_variants(_tables(spark, folder))


def check_bar_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Per price file: standard columns missing or repeated, extra fields, and whether it can be read."""
    return sources.check_bar_headers(_tables(spark, folder))


def bars_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line of every price file, typed by its own header and tagged with its ticker."""
    return sources.ingest_bars(_tables(spark, folder))


def bars_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines that cannot be typed, with the reason, so clean lines can still be ingested."""
    return sources.quarantine_lines(_tables(spark, folder))


def listings_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The listings with known columns, upper-cased join symbol and typed lot size."""
    return _listings(spark, folder)


def check_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The listings after their check: one row with the data rows and distinct symbols."""
    raw = read_raw_listings(spark, folder)
    sources.check_listings(raw)
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.upper("symbol")).alias("symbols"),
    )


def delivery_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery folder: price files, other files, empty files, data lines, tickers and bytes."""
    return sources.delivery_manifest(_tables(spark, folder))


def file_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per price file: empty, zero, repeated and out-of-order lines and its date range."""
    return plans.file_quality_report(_tables(spark, folder))


def late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries that arrived after a delivery for a later trading day."""
    return plans.late_deliveries(_tables(spark, folder).deliveries)


def approx_symbol_count(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct tickers per delivery and overall, from mergeable sketches."""
    return plans.approx_symbol_count(sources.ingest_bars(_tables(spark, folder)))


# -- merging deliveries -----------------------------------------------------


def bars_consolidated(spark: SparkSession, folder: str) -> DataFrame:
    """One current bar per ticker and date: the latest delivery's."""
    return _consolidated(spark, folder)


def restated_history_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker-dates whose bar changed between the earliest and latest delivery holding it."""
    t = _tables(spark, folder)
    return restated_bars(sources.ingest_bars(t), t.deliveries)


def bars_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every bar with the deliveries that started and replaced it, stored and read back."""
    history = plans.write_history(spark, _tables(spark, folder), new_scratch_dir(spark, "history"))
    return history.select(*plans.VERSION_COLUMNS)


def duplicate_bar_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker-dates held by several lines of one delivery, and whether those lines disagree."""
    return duplicate_bars(sources.ingest_bars(_tables(spark, folder)))


# -- indicators -------------------------------------------------------------


def daily_return(spark: SparkSession, folder: str) -> DataFrame:
    """One-day simple return of each ticker's close."""
    return with_return(_consolidated(spark, folder)).select("symbol", "date", "close", "return_1d")


def rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Population standard deviation of each ticker's returns over the last 20 rows."""
    return with_volatility(with_return(_consolidated(spark, folder))).select("symbol", "date", "vol_20d")


def moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Moving averages of each ticker's close over the last 20 and 50 rows."""
    return with_moving_averages(_consolidated(spark, folder)).select("symbol", "date", "ma_20", "ma_50")


def indicators_on_adj_close(spark: SparkSession, folder: str) -> DataFrame:
    """Return, volatility and averages computed on the adjusted close."""
    out = with_indicators(_consolidated(spark, folder), value="adj_close")
    return out.select("symbol", "date", "adj_close", "return_1d", "vol_20d", "ma_20", "ma_50")


def indicators_custom_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Merged bars with return, volatility and moving averages (default sizes)."""
    return with_indicators(_consolidated(spark, folder))


def check_indicator_input(spark: SparkSession, folder: str) -> DataFrame:
    """Indicators after checking the input carries symbol, date and close."""
    bars = _consolidated(spark, folder)
    require_columns(bars, ["symbol", "date", "close"])
    return with_indicators(bars)


def price_jump_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bars whose close halves or doubles against the previous bar, with the adjusted-close move."""
    return plans.price_jumps(_consolidated(spark, folder))


def gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive dated bars of a ticker more than five calendar days apart."""
    return plans.gap_report(_consolidated(spark, folder))


# -- market analysis --------------------------------------------------------


def monthly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Merged bars rolled up by calendar month."""
    return analysis.period_bars(_consolidated(spark, folder))


def ma_crossover_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Every trade of holding a ticker while its 20-row average is above its 50-row average."""
    return analysis.crossover_trades(_consolidated(spark, folder))


def correlated_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker's five peers with the most similar daily returns."""
    return analysis.correlated_peers(with_return(_consolidated(spark, folder), "adj_close"))


def ticker_risk_report(spark: SparkSession, folder: str) -> DataFrame:
    """Total return, greatest drawdown and beta of every ticker."""
    return analysis.risk_report(with_return(_consolidated(spark, folder), "adj_close"))


def exchange_daily_index(spark: SparkSession, folder: str) -> DataFrame:
    """Daily equal-weight index and breadth of each listing exchange."""
    return analysis.exchange_index(with_return(_consolidated(spark, folder), "adj_close"), _listings(spark, folder))


# -- listings join and reports ----------------------------------------------


def attach_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Merged bars left-joined to the listings on the exact symbol."""
    return _attach(_consolidated(spark, folder).select(*BAR_COLUMNS), _listings(spark, folder))


def enriched_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Merged bars with indicators, left-joined to the listings."""
    return _enriched(spark, folder)


def check_nonempty_result(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched result, after the checks that must pass before anything is written."""
    t = _tables(spark, folder)
    listings, headers, _ = plans.validate_run_inputs(t, read_raw_listings(spark, folder))
    return plans.enriched_result(t, listings, headers=headers)


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row and distinct-ticker counts after ingest and after the listing join."""
    t = _tables(spark, folder)
    bars = sources.ingest_bars(t)
    return plans.dataset_profile(bars, enrich_bars(consolidate_bars(bars, t), _listings(spark, folder)))


def symbol_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker: rows, mean close and mean volatility of the enriched result."""
    return plans.symbol_summary(_enriched(spark, folder))


def ordered_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The first five enriched rows by ticker and date."""
    return plans.ordered_sample(_enriched(spark, folder))


def summary_by_exchange(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing exchange: bars, tickers, mean return and mean volatility."""
    return plans.summary_by_exchange(_enriched(spark, folder))


def latest_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker's most recent bar with its indicators and two listing fields."""
    return plans.latest_indicators(_enriched(spark, folder))


def volatility_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The ten tickers with the highest current volatility, ranked."""
    return plans.volatility_top_k(plans.latest_indicators(_enriched(spark, folder)))


def unlisted_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers with bars but no listing."""
    return plans.unlisted_symbols(_consolidated(spark, folder), _listings(spark, folder))


def listings_without_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Listed tickers with no bars."""
    return plans.listings_without_bars(_listings(spark, folder), _consolidated(spark, folder))


def duplicate_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers listed more than once, which multiply their bars in the join."""
    return plans.duplicate_listings(_listings(spark, folder))


def listing_symbol_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Listing symbols with surrounding spaces or tabs, which never match a ticker."""
    return plans.listing_symbol_whitespace(read_raw_listings(spark, folder), _consolidated(spark, folder))


def sql_view(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched result through the session SQL view prices_enriched."""
    name = plans.register_view(_enriched(spark, folder))
    return spark.sql(f"SELECT * FROM {name}")


def sql_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The per-ticker summary answered in SQL over the view; the ordered sample is stored alongside."""
    reports = plans.sql_reports(_enriched(spark, folder))
    reports.sample.write.parquet(f"{new_scratch_dir(spark, 'reports')}/sample")
    return reports.summary


def _store_reports(spark: SparkSession, reports) -> None:
    """Compute both reports of a daily run and keep them as Parquet."""
    path = new_scratch_dir(spark, "reports")
    reports.sample.write.parquet(f"{path}/sample")
    reports.summary.write.parquet(f"{path}/summary")


# -- publishing -------------------------------------------------------------


def _published(spark: SparkSession, folder: str) -> str:
    """Write the enriched result under a fresh scratch folder and return its path."""
    path = new_scratch_dir(spark, "enriched")
    sinks.write_partitioned(_enriched(spark, folder), path)
    return path


def enriched_parquet_write(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the enriched result as symbol-partitioned Parquet; rows per partition written."""
    return sinks.partition_row_counts(spark, _published(spark, folder))


def parquet_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The published Parquet read back, ticker as text, in the enriched column order."""
    return sinks.read_partitioned(spark, _published(spark, folder))


def symbol_partition_read(spark: SparkSession, folder: str, symbol: str = "ZQIX") -> DataFrame:
    """One ticker's published rows, reading only its partition."""
    return sinks.read_symbol(spark, _published(spark, folder), symbol)


def summary_from_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The per-ticker summary computed from the published Parquet."""
    return plans.symbol_summary(sinks.read_partitioned(spark, _published(spark, folder)))


def table_roundtrip(spark: SparkSession, folder: str, name: str = DEFAULT_TABLE) -> DataFrame:
    """Publish the enriched result as a symbol-partitioned catalog table and read it back."""
    sinks.save_table(_enriched(spark, folder), name, new_scratch_dir(spark, "table"))
    return sinks.read_table(spark, name, enriched_columns())


def daily_etl_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole daily job: checks, merge, indicators, listings, Parquet output and reports."""
    run = plans.run_daily_job(
        spark, _tables(spark, folder), read_raw_listings(spark, folder), new_scratch_dir(spark, "daily")
    )
    _store_reports(spark, run.reports)
    return run.output


def daily_etl_table_run(spark: SparkSession, folder: str, name: str = DEFAULT_TABLE) -> DataFrame:
    """The whole daily job publishing a catalog table."""
    run = plans.run_daily_table_job(
        spark, _tables(spark, folder), read_raw_listings(spark, folder), name, new_scratch_dir(spark, "table")
    )
    _store_reports(spark, run.reports)
    return run.output


