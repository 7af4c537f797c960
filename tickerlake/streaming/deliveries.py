"""Applying deliveries to the consolidated bars as they arrive.

A delivery is announced by a manifest file (one row per delivery, shaped
like the `deliveries` table) landing in a folder. A Structured Streaming
query reads the manifests with the file source and, in `foreachBatch`,
ingests the announced deliveries' price files from the delivery tables and
stores their bars.

Exactly-once result from an at-least-once sink: each delivery's bars lie in
a folder of their own and are merged when the table is read, the latest
(drop_date, drop_id) winning. A micro-batch that is replayed after a stop
builds the same folders again from the raw files, whatever the stop left of
them, and a delivery that arrives late never hides bars of a newer one. The
stream's checkpoint records which manifests were applied, so a restart
resumes after the last applied delivery.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..plans.pipeline import read_consolidated, upsert_deliveries
from ..sources.tables import Deliveries

MANIFEST_SCHEMA = "drop_id bigint, drop_date date, folder string, arrived_at timestamp"
# Every batch reads the price lines once, so a backlog is taken in few batches.
MANIFESTS_PER_BATCH = 256


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The maintained consolidated bars."""
    return read_consolidated(spark, table_path)


def apply_deliveries(spark: SparkSession, tables: Deliveries, drop_ids: DataFrame, table_path: str) -> None:
    """Store the bars of some deliveries; a delivery that `tables` do not hold is an error."""
    upsert_deliveries(spark, tables, drop_ids, table_path)


def start_delivery_stream(
    spark: SparkSession,
    manifests_path: str,
    open_tables: Callable[[], Deliveries],
    table_path: str,
    checkpoint_path: str,
    manifests_per_batch: int = MANIFESTS_PER_BATCH,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that applies arriving delivery manifests to the table.

    `open_tables` is called for every micro-batch, so that files which landed
    after the start are seen, and again while that brings more deliveries of the
    batch. A manifest whose delivery is still not there stops the stream; the
    next start takes the manifests of its batch again. With `available_now`
    the query applies every manifest present and then stops; otherwise it
    keeps polling the folder. Manifests are taken in file arrival order, those
    that have arrived together, up to `manifests_per_batch` at a time.
    """
    manifests = (
        spark.readStream.schema(MANIFEST_SCHEMA)
        .option("maxFilesPerTrigger", manifests_per_batch)
        .parquet(manifests_path)
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        waiting = batch.select("drop_id")
        while not waiting.isEmpty():
            tables = open_tables()
            landed = waiting.join(tables.deliveries, "drop_id", "left_semi")
            # If none has landed, all that wait are named in the error.
            apply_deliveries(spark, tables, waiting if landed.isEmpty() else landed, table_path)
            waiting = waiting.join(tables.deliveries, "drop_id", "left_anti")

    writer = manifests.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_delivery_stream(
    spark: SparkSession,
    manifests_path: str,
    open_tables: Callable[[], Deliveries],
    table_path: str,
    checkpoint_path: str,
    manifests_per_batch: int = MANIFESTS_PER_BATCH,
) -> DataFrame:
    """Apply every manifest present, wait for the stream to finish and return the table."""
    query = start_delivery_stream(spark, manifests_path, open_tables, table_path, checkpoint_path, manifests_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"delivery stream failed: {query.exception()}")
    return read_table(spark, table_path)
