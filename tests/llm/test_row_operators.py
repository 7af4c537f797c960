"""Joins, shards and mixes against brute force on small rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tickerlake.llm.components import connected_components
from tickerlake.llm.embedding_dedup import near_embeddings
from tickerlake.llm.mixing import cycle_places, mix_sources, schedule
from tickerlake.llm.sharding import assign_shards, jump_hash
from tickerlake.llm.shingle_join import near_duplicates


def components(ids, linked):
    root = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if a < b and linked(a, b) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


def published_jump_hash(key, shards):
    key, at, after = key % 2**64, -1, 0
    while after < shards:
        at, key = after, (key * 2862933555777941757 + 1) % 2**64
        after = int((at + 1) * (2.0**31 / ((key >> 33) + 1)))
    return at


def test_jump_hash_equals_the_published_one(spark):
    keys = [0, -1, 2**63 - 1, -(2**63), *(n * 7919**3 for n in range(60))]
    rows = spark.createDataFrame([(k,) for k in keys], "key long")
    for shards in (1, 8, 500):
        found = [r[0] for r in rows.select(jump_hash(F.col("key"), shards)).collect()]
        assert found == [published_jump_hash(key, shards) for key in keys]


def test_slots_have_no_gaps_and_a_new_shard_only_takes(spark):
    rows = spark.range(500).select("id", F.lit("own").alias("slot")).union(spark.createDataFrame([(None, "own")] * 3, "id long, slot string"))
    found = assign_shards(rows, "id", 4).collect()
    for shard in range(4):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert {r.grown_shard for r in found if r.grown_shard != r.shard} == {4}
    assert assign_shards(rows.limit(0), "id", 4).count() == 0


def test_every_source_stays_within_one_block_of_its_share():
    units = [50, 30, 15, 5]
    order = {slot: source for source, places in enumerate(cycle_places(units)) for slot in places}
    sent = Counter()
    for slot in range(100):
        sent[order[slot]] += 1
        assert all(abs(sent[s] - u * (slot + 1) / 100) < 1 for s, u in enumerate(units))


def test_shares_do_not_drift_in_long_mixes():
    for weights in ({"a": 2, "b": 1}, {"a": 0.9999, "b": 0.0001}, {"a": 2 / 3, "b": 1 / 3}):
        blocks = {"a": 60_000, "b": 60_000}
        first = {row[0]: row for row in schedule(blocks, weights)[0] if row[1] == 0}
        sent = {source: row[3] - row[2] for source, row in first.items()}
        slots, whole = sum(sent.values()), sum(weights.values())
        assert slots >= 60_000
        assert all(abs(sent[s] - slots * weights[s] / whole) < 1 for s in weights)


def test_mix_keeps_all_rows_and_their_windows(spark):
    rows = [(n, None if n % 7 == 0 else f"s{n % 3}", None if n == 5 else n % 11) for n in range(400)]
    mixed = mix_sources(spark.createDataFrame(rows, "id long, source string, size long"), "source", "id", "size", {"s0": 3, "s1": 1}, 20)
    found = mixed.collect()
    assert sorted(r.id for r in found) == list(range(400))
    assert all(r.release <= r.slot < r.deadline for r in found)
    assert min(r.slot for r in found if r.source not in ("s0", "s1")) > max(r.slot for r in found if r.source in ("s0", "s1"))


def test_near_duplicates_equal_brute_force(spark):
    random.seed(3)
    base = [f"w{random.randint(0, 400)}" for _ in range(120)]
    texts = [None, "", "one two", "ONE two", " ".join(base)]
    for edits in (0, 1, 1, 2, 3, 3, 5, 8, 12, 20):
        words = list(base)
        for _ in range(edits):
            words[random.randrange(len(words))] = f"n{random.randint(0, 9)}"
        texts.append(" ".join(words))
    texts += [" ".join(f"u{random.randint(0, 50)}" for _ in range(60)) for _ in range(6)]

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = [shingles(text) for text in texts]
    want = components(range(len(texts)), lambda a, b: sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = near_duplicates(rows, "id", "text", percent=85, width=4).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), want[i]) for i in want}


def test_embeddings_find_nearly_all_links(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(30, 32))
    vectors = [c + draw.normal(scale=0.08, size=32) for c in centres for _ in range(12)]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, rows[0][1], None), (904, rows[0][1], 0)]
    found = {r.id: r for r in near_embeddings(spark.createDataFrame(rows + odd, "id long, v array<double>, label int"), "id", "v", "label").collect()}
    unit = np.array(vectors + [vectors[0]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows] + [0])
    links = (unit @ unit.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(len(unit), dtype=bool)
    counted = np.array([found[i].n_links for i in [*range(len(vectors)), 904]])
    assert (counted <= links.sum(axis=1)).all() and counted.sum() >= 0.9 * links.sum()
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in (900, 901, 902, 903))


def test_embeddings_of_every_length_are_searched(spark):
    draw = np.random.default_rng(6)
    vectors = [draw.normal(size=size).tolist() for size in [16] * 520 + [24] * 510 + [3]]
    near = [[x * (1 + 1e-3 * (-1) ** place) for place, x in enumerate(v)] for v in vectors]
    rows = spark.createDataFrame([(n, v, 1) for n, v in enumerate(vectors + near)], "id long, v array<double>, label int")
    found = {r.id: r for r in near_embeddings(rows, "id", "v", "label").collect()}
    assert len(found) == 2 * len(vectors)
    assert all(found[n].n_links == 1 and found[n + len(vectors)].component_id == n for n in range(len(vectors)))


def test_a_repeated_vector_is_one_more_link_and_no_more_rows(spark):
    a, b, far = [1.0, 0.0, 0.2], [1.0, 0.01, 0.2], [0.0, 1.0, -1.0]
    rows = [(7, a, 1), (7, a, 1), (8, b, 1), (9, far, 1), (9, b, 1), (None, a, 1), (3, far, 1)]
    found = near_embeddings(spark.createDataFrame(rows, "id long, v array<double>, label int"), "id", "v", "label").collect()
    counted = sorted(((r.id, r.v, r.n_links, r.component_id) for r in found), key=str)
    # Key 9 has a vector of each kind, so it joins both of them in one component.
    want = [(7, a, 3, 3), (7, a, 3, 3), (8, b, 3, 3), (9, far, 1, 3), (9, b, 3, 3), (None, a, 0, None), (3, far, 1, 3)]
    assert counted == sorted(want, key=str)
    empty = near_embeddings(spark.createDataFrame([], "id long, v array<double>, label int"), "id", "v", "label")
    assert empty.count() == 0


def test_codes_find_links_near_the_threshold_among_many_vectors(spark):
    draw = np.random.default_rng(8)
    one = draw.normal(size=(1500, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    aside = draw.normal(size=one.shape)
    aside -= (aside * one).sum(axis=1, keepdims=True) * one
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    other = 0.981 * one + np.sqrt(1 - 0.981**2) * aside
    rows = [(n, v.tolist(), 1) for n, v in enumerate(np.concatenate((one, other)))]
    found = near_embeddings(spark.createDataFrame(rows, "id long, v array<double>, label int"), "id", "v", "label").collect()
    assert len(found) == 3000 and sum(r.n_links == 1 for r in found) >= 0.97 * 3000
    assert all(r.component_id % 1500 == r.id % 1500 for r in found)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(5, 5), (None, 3)]
    roots = dict(connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect())
    assert roots == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}
