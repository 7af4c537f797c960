"""Connected components of a graph of any size, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.storage import saved


def _checked(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges written to shared storage, and their count and digest."""
    kept = saved(edges)
    digest = F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))
    return kept, tuple(kept.agg(F.count("*"), digest).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy(F.col("node").alias("centre")).agg(F.min("root").alias("least"))
    linked = both.join(least, F.col("node") == F.col("centre")).where(F.col("root") > F.col("node"))
    return linked.select(F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy(F.col("node").alias("centre")).agg(F.min("root").alias("least"))
    linked = edges.join(least, F.col("node") == F.col("centre")).select(F.col("root").alias("node"), "least")
    every = linked.union(least.select("centre", "least")).where("node > least")
    return every.select("node", F.col("least").alias("root")).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, root): for every node that is not the smallest of its component, the smallest one.

    links: pairs of bigint nodes in any direction; repeats, pairs of equal nodes
    and pairs with a null do not matter. Nodes missing from the result are their
    own roots. Each contraction is two aggregates with map-side totals and two
    joins, so a node with very many links never needs one task, and every round
    is written to shared storage, which also bounds the lineage.
    """
    pairs = links.select(F.col(left).cast("long").alias("a"), F.col(right).cast("long").alias("b")).where("a != b")
    edges, now = _checked(pairs.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    while now[0]:
        before = now
        edges, now = _checked(_small_star(_large_star(edges)))
        if now == before:
            break
    return edges
