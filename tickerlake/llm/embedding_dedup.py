"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A learned rotation turns each vector into balanced bits. The bits are cut into
chunks, one table each: two near vectors agree on all bits of at least one chunk
with high probability, so only vectors with an equal chunk are compared, by the
cosine of the original vectors. A bucket's pairs are counted and connected inside
the task that compares them; pairs themselves are never written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.columns import pack, unpack
from tickerlake.llm.components import connected_components
from tickerlake.llm.storage import saved

CHUNK_BITS, TABLES = 16, 8
# Larger buckets are cut into blocks of this many vectors, and every two blocks are compared in a task of their own.
BLOCK = 1000
TASK_ROWS = 20_000


def learn_rotations(sample: np.ndarray, bits: int, rounds: int = 30, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection (dimensions x bits) whose signs are balanced bits.

    Iterative quantisation turns the principal axes so that their signs lose the
    least. If more bits are wanted than there are axes, further rotations from
    other starts give them.
    """
    random = np.random.default_rng(seed)
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    axes = axes[:, ::-1][:, : min(bits, sample.shape[1])]
    projected, parts = centred @ axes, []
    while sum(part.shape[1] for part in parts) < bits:
        rotation, _ = np.linalg.qr(random.normal(size=(axes.shape[1], axes.shape[1])))
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
            rotation = (left @ right).T
        parts.append(axes @ rotation)
    return mean, np.concatenate(parts, axis=1)[:, :bits]


def hamming_chunks(vectors: np.ndarray, mean: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """The value of each chunk of CHUNK_BITS bits of each vector's code."""
    bits = ((vectors - mean) @ projection >= 0).reshape(len(vectors), -1, CHUNK_BITS)
    return bits @ (1 << np.arange(CHUNK_BITS))


def _compare(vectors: np.ndarray, chunks: np.ndarray, copies: np.ndarray, table: int, first: np.ndarray, least: float):
    """Links of each vector that this table finds first, and the smallest vector that it reaches (rows are sorted by id).

    first: which vectors are in the first of two blocks, or all if there is one block, compared with itself.
    """
    count = len(vectors)
    links, roots = np.zeros(count, np.int64), np.arange(count)
    rows = np.flatnonzero(first)
    columns = rows if len(rows) == count else np.flatnonzero(~first)
    pairs = []
    for at in range(0, len(rows), 256):
        part = rows[at : at + 256]
        left, right = np.nonzero(vectors[part] @ vectors[columns].T >= least)
        left, right = part[left], columns[right]
        if len(rows) == count:
            left, right = left[left < right], right[left < right]
        unseen = ~(chunks[left, :table] == chunks[right, :table]).any(axis=1)
        np.add.at(links, left[unseen], copies[right[unseen]])
        np.add.at(links, right[unseen], copies[left[unseen]])
        pairs.append((left, right))
    left, right = np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])
    while np.any(roots[left] != roots[right]):
        low = np.minimum(roots[left], roots[right])
        np.minimum.at(roots, left, low)
        np.minimum.at(roots, right, low)
    return links, roots


def _search(least: float):
    """Compare the vectors of every bucket in a group of rows."""

    def compute(rows: pd.DataFrame) -> pd.DataFrame:
        order = ["bucket", "block_a", "block_b"]
        rows = rows.sort_values([*order, "id"], ignore_index=True)
        vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        chunks, ids, copies = np.stack(rows["chunks"].to_numpy()), rows["id"].to_numpy(), rows["copies"].to_numpy()
        keys, blocks, tables = rows[order].to_numpy(), rows["block"].to_numpy(), rows["table"].to_numpy()
        starts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1))))
        found = [np.zeros((3, 0), np.int64)]
        for begin, end in zip(starts, [*starts[1:], len(rows)], strict=True):
            _, block_a, block_b = keys[begin]
            own = slice(begin, end)
            first = (blocks[own] == block_a) | (block_a == block_b)
            if block_a == block_b or not first.all():
                links, roots = _compare(vectors[own], chunks[own], copies[own], tables[begin], first, least)
                met = np.flatnonzero((links > 0) | (roots != np.arange(end - begin)))
                found.append(np.stack((ids[own][met], links[met], ids[own][roots[met]])))
        return pd.DataFrame(np.concatenate(found, axis=1).T, columns=["id", "links", "root"])

    return compute


def near_embeddings(
    rows: DataFrame, key: str, vector: str, label: str, least: float = 0.98, sample_rows: int = 20_000
) -> DataFrame:
    """Add `n_links`, `component_id` and `kept` to every row.

    Two vectors link when their labels are equal and their cosine, in double
    precision, is at least `least`. n_links counts the other vectors linked to a
    row, component_id is the smallest key that a chain of links reaches, and kept
    marks the row that stands for its component. Rows whose key, label or vector
    is null, or whose vector is zero or holds a null or non-finite value, link
    with nothing, and vectors of different lengths do not link. Keys are bigints.
    Rows that repeat a key are vectors of their own, each with its own links, and
    belong to one component. Each length has a rotation of its own; all are
    learned on a sample of about sample_rows vectors together, and all rows are
    indexed and searched. Columns of the added names are replaced.
    """
    spark = rows.sparkSession
    values, named = F.col(f"`{vector}`").cast("array<double>"), F.col(f"`{label}`")
    own = {
        "id": F.col(f"`{key}`").cast("long"),
        "same": F.xxhash64(named, values),
        "check": F.xxhash64(values, named),
    }
    given = rows.select(*(value.alias(name) for name, value in own.items()), values.alias("vector"), named.alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = F.col("id").isNotNull() & F.col("label").isNotNull()
    usable = given.where(known & finite & F.exists("vector", lambda x: x != 0))

    # Equal vectors are one vector with a number of copies.
    groups = usable.groupBy("same", "check").agg(
        F.min("id").alias("first"),
        F.count("*").alias("copies"),
        F.any_value("vector").alias("vector"),
        F.xxhash64(F.any_value("label")).alias("label"),
    )
    distinct = saved(groups.select("*", F.monotonically_increasing_id().alias("id"), F.size("vector").alias("length")))
    lengths = dict(distinct.groupBy("length").count().collect())
    if not lengths:
        alone = {"n_links": F.lit(0).cast("long"), "component_id": F.col(f"`{key}`").cast("long"), "kept": F.lit(True)}
        return unpack(pack(rows, **alone), *alone)
    firsts = distinct.select("same", "check", "first", "copies", F.col("id").alias("vector_id"))
    copies = usable.select(*own).distinct().join(firsts, ["same", "check"])

    each = sample_rows / len(lengths)
    shares = spark.createDataFrame([(length, 1e6 * each / count) for length, count in lengths.items()], "length int, share double")
    sample = (
        distinct.join(F.broadcast(shares.withColumnRenamed("length", "sampled")), F.col("length") == F.col("sampled"))
        .where(F.pmod(F.xxhash64(F.lit("sample"), "same"), F.lit(1_000_000)) < F.col("share"))
        .select("length", "vector")
        .toPandas()
    )
    sampled = dict(list(sample.groupby("length")["vector"]))
    rotations = {}
    for length in lengths:
        # Both directions of every axis join the sample: codes learned from a few like vectors alone would tell only those apart.
        vectors = np.stack([*sampled.get(length, []), *np.eye(length), *-np.eye(length)])
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        rotations[length] = learn_rotations(vectors, CHUNK_BITS * TABLES)
    model = spark.sparkContext.broadcast(rotations)

    def index(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for length, alike in part.groupby("length"):
                vectors = np.stack(alike["vector"].to_numpy())
                vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                yield alike.assign(chunks=list(hamming_chunks(vectors, *model.value[length])))

    labelled = distinct.select("id", "length", "vector", "label", "copies")
    columns = "id long, length int, vector array<double>, label long, copies long, chunks array<long>"
    coded = saved(labelled.mapInPandas(index, columns))
    entries = coded.select("*", F.posexplode("chunks").alias("table", "chunk")).withColumn(
        "bucket", F.xxhash64("label", "length", "table", "chunk")
    )
    sizes = saved(
        entries.groupBy("bucket").count().where("count > 1").withColumn("blocks", F.expr(f"(count - 1) div {BLOCK} + 1"))
    )
    tasks = (sizes.agg(F.sum(F.col("count") * F.col("blocks"))).first()[0] or 0) // TASK_ROWS + 1
    dealt = (
        entries.join(sizes, "bucket")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("block_a", F.least("block", "other"))
        .withColumn("block_b", F.greatest("block", "other"))
        .withColumn("task", F.pmod(F.xxhash64("bucket", "block_a", "block_b"), F.lit(tasks)))
        .select("task", "length", "bucket", "table", "block", "block_a", "block_b", "id", "copies", "chunks", "vector")
    )
    found = saved(dealt.groupBy("task", "length").applyInPandas(_search(least), "id long, links long, root long"))

    links = found.groupBy(F.col("id").alias("linked")).agg(F.sum("links").alias("links"))
    one, other = (firsts.select(F.col("vector_id").alias(name), F.col("first").alias(f"first_{name}")) for name in ("id", "root"))
    reached = found.where("id != root").join(one, "id").join(other, "root").select("first_id", "first_root")
    roots = connected_components(reached.union(copies.select("id", "first")), "first_id", "first_root")
    counted = copies.join(links, F.col("vector_id") == F.col("linked"), "left").select(
        *own, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    placed = (
        pack(rows, **own)
        .join(counted, [*own], "left")
        .join(roots, F.col("id") == F.col("node"), "left")
        .select("row", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "id").alias("component_id"), "id")
        .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
    )
    return unpack(placed, "n_links", "component_id", "kept")
