"""Near-duplicate documents by a grouped prefix join on word shingles.

Two documents link when the Jaccard similarity of their sets of word runs
reaches a threshold. The join finds every link between different texts without
comparing all pairs:

1. Equal sets become one document.
2. Linked documents must share some of the shingles with the smallest hashes.
   Only those are shuffled, and most documents drop out here.
3. The others' shingles are ordered from rare to common. Linked documents share
   one in a short prefix of that order. Documents with equal prefixes and sizes
   form a group, and the groups are joined on the prefix shingles. Sizes and the
   places of the shared shingle rule out most group pairs.
4. The remaining pairs are expanded to their members and verified exactly. First
   only pairs with the most central group of each shingle are, which links large
   families of copies with few comparisons; then all pairs still unconnected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.columns import pack, unpack
from tickerlake.llm.components import connected_components
from tickerlake.llm.memory import giving_back
from tickerlake.llm.storage import saved
from tickerlake.llm.words import mix, shingle_sets

# A linked document shares at least this many percent of its shingles' number, and one more, in the hash prefix.
EXTRA_PERCENT = 5
PART_TEXTS = 200
# A list of ids is sent to all executors up to this length (32 MB), and joined by a shuffle beyond it.
SENT_IDS = 4_000_000


def _needed(size, percent: int):
    """Fewest shingles that a set of this size shares with one it links to."""
    return (size * percent + 99) // 100


def _sketch(percent: int, width: int):
    """Per text: the size of its set, a digest of it, and its prefix by hash."""

    def compute(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for at in range(0, len(part), PART_TEXTS):
                piece = part.iloc[at : at + PART_TEXTS]
                sets = shingle_sets(piece["text"], width)
                size = np.array([len(found) for found in sets], np.int64)
                lengths = np.minimum(size, size - _needed(size, percent) + 1 + size * EXTRA_PERCENT // 100)
                yield pd.DataFrame(
                    {
                        "doc": piece["doc"].to_numpy(),
                        "size": size,
                        "digest": [found.sum().astype(np.int64) for found in sets],
                        "check": [mix(found).sum().astype(np.int64) for found in sets],
                        "prefix": [found[:n].view(np.int64) for found, n in zip(sets, lengths, strict=True)],
                    }
                )

    return giving_back(compute)


def _whole_sets(width: int):
    def compute(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for at in range(0, len(part), PART_TEXTS):
                piece = part.iloc[at : at + PART_TEXTS]
                sets = [found.view(np.int64) for found in shingle_sets(piece["text"], width)]
                yield pd.DataFrame({"doc": piece["doc"].to_numpy(), "shingles": sets})

    return giving_back(compute)


def _repeated(shingles: DataFrame) -> DataFrame:
    """(shared, df): the shingles of at least two documents, and of how many."""
    counts = shingles.groupBy(F.col("shingle").alias("shared")).agg(F.count("*").alias("df"))
    return counts.where("df > 1")


def _may_link(documents: DataFrame, percent: int) -> DataFrame:
    """Ids of documents whose hash prefix has enough shingles in common with others."""
    shingles = documents.select("doc", "size", F.explode("prefix").alias("shingle"))
    common = shingles.join(_repeated(shingles), F.col("shingle") == F.col("shared")).groupBy("doc", "size").count()
    smallest_partner = F.expr(f"(size * {percent} + 99) div 100")
    return common.where(F.col("count") > F.floor(smallest_partner * EXTRA_PERCENT / 100)).select("doc")


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """(doc, size, prefix): the rarest shingles of each document that can still link.

    prefix holds the places and values of those that other documents have too;
    shingles of one document alone come first in the order and need no entry.
    """
    shingles = sets.select("doc", F.size("shingles").cast("long").alias("size"), F.explode("shingles").alias("shingle"))
    ranked = (
        shingles.join(_repeated(shingles), F.col("shingle") == F.col("shared"))
        .groupBy("doc", "size")
        .agg(F.sort_array(F.collect_list(F.struct("df", "shingle"))).alias("ranked"))
    )
    alone = F.col("size") - F.size("ranked")
    length = F.expr(f"size - (size * {percent} + 99) div 100 + 1") - alone
    placed = F.transform(
        F.slice("ranked", 1, length.cast("int")),
        lambda item, place: F.struct((place + F.col("size") - F.size("ranked")).alias("place"), item["shingle"].alias("shingle")),
    )
    return ranked.where(length > 0).select("doc", "size", placed.alias("prefix"))


def _can_reach(percent: int, size_a: str, place_a: str, size_b: str, place_b: str) -> str:
    """SQL: whether two sets whose first common shingle has these places can be similar enough."""
    most = f"least({size_a} - {place_a}, {size_b} - {place_b})"
    return f"100 * {most} >= {percent} * ({size_a} + {size_b} - {most})"


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets really are similar enough."""
    first = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("shingles_a"))
    second = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("shingles_b"))
    shared = pairs.join(first, "a").join(second, "b").select(
        "a",
        "b",
        F.size(F.array_intersect("shingles_a", "shingles_b")).alias("common"),
        (F.size("shingles_a") + F.size("shingles_b")).alias("both"),
    )
    return shared.where(F.col("common") * 100 >= (F.col("both") - F.col("common")) * percent).select("a", "b")


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of similar documents that connect all documents connected by such pairs."""
    prefixes = saved(_prefixes(sets, percent).withColumn("same", F.xxhash64("size", "prefix")))
    groups = prefixes.groupBy("same", "size").agg(F.min("doc").alias("group"))
    grouped = saved(prefixes.join(groups, ["same", "size"]).select("doc", "group", "size", "prefix"))
    members = grouped.select("doc", "group")
    heads = grouped.where("doc = group").select("group", "size", F.explode("prefix").alias("item"))
    postings = saved(heads.select("group", "size", "item.place", "item.shingle"))

    centres = postings.groupBy(F.col("shingle").alias("met")).agg(
        F.min(F.struct("place", F.col("group").alias("centre"), F.col("size").alias("centre_size"))).alias("c"),
        F.count("*").alias("lists"),
    )
    star = (
        postings.join(centres.where("lists > 1").select("met", "c.*").withColumnRenamed("place", "centre_place"), F.col("shingle") == F.col("met"))
        .where(f"group != centre AND {_can_reach(percent, 'size', 'place', 'centre_size', 'centre_place')}")
        .select(F.col("centre").alias("a"), "group")
        .distinct()
    )
    inside = members.select(F.col("group").alias("a"), F.col("doc").alias("b")).where("a != b")
    near = star.join(members, "group").select("a", F.col("doc").alias("b")).union(inside)
    found = saved(_verified(near.distinct(), sets, percent))

    roots = connected_components(found, "a", "b")
    placed = saved(
        members.join(roots, F.col("doc") == F.col("node"), "left").select("doc", "group", F.coalesce("root", "doc").alias("root"))
    )
    spread = placed.groupBy("group").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    open_lists = postings.join(spread, "group")
    one, two = (
        open_lists.select("shingle", *(F.col(name).alias(f"{name}_{side}") for name in ("group", "size", "place", "low", "high")))
        for side in ("a", "b")
    )
    apart = "group_a < group_b AND (low_a != low_b OR low_a != high_a OR low_b != high_b)"
    reach = _can_reach(percent, "size_a", "place_a", "size_b", "place_b")
    crossing = one.join(two, "shingle").where(f"{apart} AND {reach}").select("group_a", "group_b")
    mixed = spread.where("low != high").select(F.col("group").alias("group_a"), F.col("group").alias("group_b"))
    of_a = placed.select(F.col("doc").alias("a"), F.col("group").alias("group_a"), F.col("root").alias("root_a"))
    of_b = placed.select(F.col("doc").alias("b"), F.col("group").alias("group_b"), F.col("root").alias("root_b"))
    rest = crossing.union(mixed).distinct().join(of_a, "group_a").join(of_b, "group_b").where("root_a != root_b")
    return found.union(_verified(rest.select("a", "b"), sets, percent))


def near_duplicates(rows: DataFrame, key: str, text: str, percent: int = 80, width: int = 5) -> DataFrame:
    """Add `n_shingles` and `component_id` to every row.

    Rows link when their texts' sets of `width`-word shingles have a Jaccard
    similarity of at least `percent` hundredths; component_id is the smallest
    key that a chain of links reaches. Words are compared without the case of
    A-Z. A text with fewer words than `width` is one shingle; a null text or one
    without words has none, links with nothing and keeps its own key. Keys are
    bigints and name a row; rows that repeat a key are taken as one document
    and a null key links with nothing. Columns of the added names are replaced.
    """
    texts = rows.select(F.col(f"`{key}`").cast("long").alias("doc"), F.col(f"`{text}`").alias("text"))
    documents = saved(
        texts.mapInPandas(_sketch(percent, width), "doc long, size long, digest long, check long, prefix array<long>")
    )
    same = ["size", "digest", "check"]
    texts_apart = documents.where("size > 0").groupBy(*same).agg(F.min("doc").alias("first"), F.count("*").alias("copies"))
    copies = saved(
        documents.drop("prefix").join(texts_apart.where("copies > 1"), same).select("doc", "first").distinct()
    )
    repeats = copies.where("doc != first").select("doc")
    single = documents.where("size > 0 AND doc IS NOT NULL").join(repeats, "doc", "left_anti")
    chosen = saved(_may_link(single, percent).distinct())
    if chosen.count() <= SENT_IDS:
        chosen = F.broadcast(chosen)
    sets = saved(
        texts.join(chosen, "doc", "left_semi").mapInPandas(_whole_sets(width), "doc long, shingles array<long>").dropDuplicates(["doc"])
    )
    links = copies.select(F.col("doc").alias("a"), F.col("first").alias("b")).union(_links(sets, percent))
    roots = connected_components(links, "a", "b")
    sizes = documents.groupBy(F.col("doc").alias("sized")).agg(F.max("size").alias("n_shingles"))
    placed = (
        pack(rows, doc=F.col(f"`{key}`").cast("long"))
        .join(sizes, F.col("doc").eqNullSafe(F.col("sized")), "left")
        .join(roots, F.col("doc") == F.col("node"), "left")
        .withColumn("component_id", F.coalesce("root", "doc"))
    )
    return unpack(placed, "n_shingles", "component_id")
