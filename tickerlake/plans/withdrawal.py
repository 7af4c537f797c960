"""Taking a bad delivery back out of the published output."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ..operators.consolidate import consolidate_bars
from ..operators.enrich import enrich_bars
from ..schema import DEFAULT_MA_WINDOWS, DEFAULT_VOL_WINDOW
from ..sinks.parquet import read_partitioned, replace_partitions, retire_partitions
from ..sources.files import data_lines, price_files
from ..sources.listings import ingest_listings
from ..sources.tables import Deliveries
from .pipeline import delivery_named, ingest_touched, output_schema


def withdraw_delivery(
    spark: SparkSession,
    tables: Deliveries,
    drop_id: int,
    raw_listings: DataFrame,
    output_path: str,
    ma_windows: Iterable[int] = DEFAULT_MA_WINDOWS,
    vol_window: int = DEFAULT_VOL_WINDOW,
) -> DataFrame:
    """Bring the daily job's output to what it would be had `drop_id` never arrived, and return it.

    `tables` hold the deliveries that the output was made from; leave out those
    that were withdrawn before. Only tickers with a price file in the withdrawn
    delivery are merged again, from the other deliveries, and only their
    partitions are replaced. A ticker left without bars loses its partition:
    its folder moves into a hidden one, `_retired`, that readers skip.

    An unknown delivery, or one without which no bar would be left, is an error.
    It is raised before anything is written, and a failed write changes nothing
    either. Repeating a withdrawal that stopped half-way finishes it.
    """
    ma_windows = tuple(ma_windows)
    delivery_named(tables.deliveries, drop_id)
    remaining = tables.without([drop_id])
    if data_lines(remaining).isEmpty():
        raise RuntimeError(f"without delivery {drop_id} no bars would remain; nothing is changed")
    listings = ingest_listings(raw_listings)
    bars, part = ingest_touched(tables, drop_id, remaining)
    replace_partitions(enrich_bars(consolidate_bars(bars, part), listings, ma_windows, vol_window), output_path)

    left = price_files(data_lines(part).distinct()).select("symbol")
    gone = price_files(tables.only([drop_id]).files).select("symbol").distinct().join(left, "symbol", "left_anti")
    retire_partitions(spark, output_path, [row.symbol for row in gone.toLocalIterator()])
    return read_partitioned(spark, output_path, output_schema(listings, ma_windows, vol_window))
