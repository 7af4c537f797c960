"""Running totals inside groups, without gathering a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def running_totals(rows: DataFrame, group: str, order: str, value: str, total: str) -> DataFrame:
    """Add, as `total`, the sum of `value` over the rows that come before a row in its group.

    The order inside a group is pseudo-random but fixed: by a hash of `order`,
    then by `order`. The hash deals each group, however large, into buckets that
    are summed apart; only the bucket sums are added up across a group. With a
    value of 1 the totals number a group's rows from 0 without gaps.
    """
    dealt = rows.withColumn("bucket", F.pmod(F.xxhash64(order), F.lit(BUCKETS)))
    sums = dealt.groupBy(F.col(group).alias("sum_group"), F.col("bucket").alias("sum_bucket")).agg(
        F.sum(value).alias("bucket_sum")
    )
    before = Window.unboundedPreceding
    buckets = Window.partitionBy("sum_group").orderBy("sum_bucket").rowsBetween(before, -1)
    offsets = sums.select(
        "sum_group", "sum_bucket", F.coalesce(F.sum("bucket_sum").over(buckets), F.lit(0)).alias("offset")
    )
    inside = Window.partitionBy(group, "bucket").orderBy(F.xxhash64(order), order).rowsBetween(before, -1)
    summed = dealt.withColumn("inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    same = F.col(group).eqNullSafe(F.col("sum_group")) & (F.col("bucket") == F.col("sum_bucket"))
    return (
        summed.join(offsets, same)
        .withColumn(total, F.col("offset") + F.col("inside"))
        .drop("bucket", "sum_group", "sum_bucket", "offset", "inside")
    )
