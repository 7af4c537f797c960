"""Running totals over a global order without a single-partition window.

`Window.orderBy(...)` without a partition key moves every row into one task.
`running_total` instead range-partitions the rows by (group, order), so a
large group spans many partitions; each partition computes its local running
sums, and a small table of per-partition totals (one row per group and
partition) supplies the offset each partition starts from. Every window then
holds at most one range partition's rows, or one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def running_total(
    df: DataFrame,
    order: Sequence[Column],
    weight: str,
    out: str,
    group: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Add `out`: the sum of `weight` over rows of the same group up to and including this one.

    Rows are ordered by `order` inside each group; rows that tie on the
    whole order are summed in an unspecified order, so callers should make
    the order total when it matters.
    """
    spark = df.sparkSession
    n = partitions or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    keys = [F.col(g) for g in group] + list(order)
    ranged = df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id())
    # Written once so that partition ids stay fixed for both uses below.
    ranged = cut_lineage(ranged, "ranged")

    local_w = Window.partitionBy("_pid", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.sum(weight).over(local_w))

    per_part = ranged.groupBy(*group, "_pid").agg(F.sum(weight).alias("_w"))
    before_w = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(*group, "_pid", F.coalesce(F.sum("_w").over(before_w), F.lit(0)).alias("_off"))

    joined = local.join(offsets, [*group, "_pid"])
    return joined.withColumn(out, F.col("_local") + F.col("_off")).drop("_pid", "_local", "_off")
