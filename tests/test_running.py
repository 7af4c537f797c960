"""Distributed running totals against a direct computation."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tickerlake.operators import running_total


def test_running_total_spans_partitions(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", "c"]), i, rnd.randint(0, 3)) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, k int, w int")
    got = running_total(df, [F.col("k")], "w", "total", group=["g"], partitions=16).collect()
    expected = {}
    for g in "abc":
        acc = 0
        for _, k, w in sorted(r for r in rows if r[0] == g):
            acc += w
            expected[(g, k)] = acc
    assert len(got) == len(rows)
    assert all(r.total == expected[(r.g, r.k)] for r in got)


def test_running_total_without_groups(spark):
    df = spark.range(0, 300).select((F.col("id") * 7 % 300).alias("k"), F.lit(1).alias("one"))
    got = {r.k: r.n for r in running_total(df, [F.col("k")], "one", "n", partitions=9).collect()}
    assert got == {k: k + 1 for k in range(300)}
