"""Language-model scores by deleted interpolation of n-gram estimates.

Tokens are words and one end per text. The probability of a token mixes its
share among those that followed the token before it, its share of all tokens,
and an equal share for every word. The mixture weights depend on how frequent
the token before is, and are learned by expectation-maximisation on texts whose
own counts are taken out of the estimates.

Every word and every pair of words counts, however rare. No machine holds all
counts: texts are read in batches, the distinct words and pairs of a batch are
dealt by their hash to parts that add up their own share of the corpus, and the
sums travel back to the batches that asked for them. The weights are learned from
every batch in the query that scores the texts, so both share the sums' shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.storage import saved
from tickerlake.llm.words import hash_words, mix

END = np.uint64(1)
# Bytes of text in a batch; a longer text is a batch of its own.
BATCH_BYTES = 1 << 22
# Bytes of text whose words and pairs one part adds up.
PART_BYTES = 1 << 23
BUCKETS = 64
PAIR_MARK = np.uint64(1)
# More than the sizes of shares that are told apart when learning the weights.
CELL_SIZES = 1 << 10


def pack(numbers: np.ndarray) -> bytes:
    """Numbers from 0, compressed: how many bytes the largest needs, then the lowest bytes of all, their second, and so on."""
    places = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T
    needed = max(1, np.count_nonzero(np.bitwise_or.accumulate(places.any(axis=1)[::-1])))
    return bytes([needed]) + pa.compress(places[:needed].tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, size: int) -> np.ndarray:
    """The `size` numbers that were packed."""
    given = np.frombuffer(pa.decompress(data[1:], data[0] * size, "zstd"), np.uint8).reshape(-1, size)
    places = np.zeros((size, 8), np.uint8)
    places[:, : len(given)] = given.T
    return places.view("<u8")[:, 0]


def pack_sorted(numbers: np.ndarray) -> bytes:
    """Numbers as the steps between them, which are smaller while the numbers ascend; a step down wraps around."""
    return pack(np.diff(numbers, prepend=np.uint64(0)))


def unpack_sorted(data: bytes, size: int) -> np.ndarray:
    return np.cumsum(unpack(data, size), dtype=np.uint64)


def _tokens(texts) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts with an end after each, and where each text's tokens begin."""
    words, bounds = hash_words(texts)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


BATCH_SCHEMA = pa.schema(
    [("batch", pa.int64()), ("keys", pa.list_(pa.string())), ("learn", pa.binary()), ("lengths", pa.binary())]
    + [("distinct_words", pa.int64()), ("words", pa.binary()), ("places", pa.binary())]
)


def number_words(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per batch of texts: its distinct words, and which of them each token is."""
    task, done = TaskContext.get().partitionId(), 0
    for frame in frames:
        upto = np.cumsum(pc.fill_null(pc.binary_length(frame["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(upto):
            before = upto[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(upto, before + BATCH_BYTES, "right")))
            part, at = frame.slice(at, end - at), end
            tokens, bounds = _tokens(part["text"].to_pylist())
            words, places, times = np.unique(tokens, return_inverse=True, return_counts=True)
            # Frequent words get the lowest places, so that most tokens need one byte.
            by_times = np.argsort(-times, kind="stable")
            row = {
                "batch": task << 32 | done,
                "keys": part["key"].to_pylist(),
                "learn": part["learn"].to_numpy(zero_copy_only=False).astype(bool).tobytes(),
                "lengths": np.diff(bounds).astype(np.int64).tobytes(),
                "distinct_words": len(words),
                # Words that occur equally often, as most do once, are in the order of their hashes.
                "words": pack_sorted(words[by_times]),
                "places": pack(np.argsort(by_times)[places]),
            }
            yield pa.RecordBatch.from_pylist([row], BATCH_SCHEMA)
            done += 1


class Batch:
    """A batch's tokens as places among its entries, which are its distinct words, then its distinct pairs."""

    def __init__(self, row, parts: int):
        words = unpack_sorted(row.words, row.distinct_words)
        self.lengths = np.frombuffer(row.lengths, np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.learn = np.repeat(np.frombuffer(row.learn, bool), self.lengths)
        self.word = unpack(row.places, self.lengths.sum()).astype(np.int64)
        self.before = np.roll(self.word, 1)
        self.before[self.starts] = np.flatnonzero(words == END)
        pairs, places = np.unique(self.before * len(words) + self.word, return_inverse=True)
        self.pair = places + len(words)
        joint = mix(mix(words[pairs // len(words)]) + words[pairs % len(words)])
        self.entries = np.concatenate((words & ~PAIR_MARK, joint | PAIR_MARK))
        # In the order of their hashes, which is also that of the parts.
        self.order = np.argsort(self.entries)
        self.parts = parts

    def asked(self) -> Iterator[tuple[int, int, bytes, bytes]]:
        """Each part's number of entries, the entries, and how often they occur here in texts to learn from."""
        size = len(self.entries)
        times = np.bincount(self.word[self.learn], minlength=size) + np.bincount(self.pair[self.learn], minlength=size)
        entries, times = self.entries[self.order], times[self.order]
        part = (entries >> np.uint64(32)) * np.uint64(self.parts) >> np.uint64(32)
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1), size]
        for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield int(part[begin]), end - begin, pack_sorted(entries[begin:end]), pack(times[begin:end])

    def counts(self, sums: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token, the corpus counts of its pair, of itself and of the token before it."""
        sums = sums.sort_values("part")
        totals = np.empty(len(self.entries), np.int64)
        totals[self.order] = np.concatenate([*map(unpack, sums["sums"], sums["size"])])
        return totals[self.pair], totals[self.word], totals[self.before]

    def left_out(self, counts: tuple[np.ndarray, ...]) -> Iterator[np.ndarray]:
        """The same counts for the tokens to learn from, without those of the token's own text."""
        text = (np.repeat(np.arange(len(self.lengths)), self.lengths) * len(self.entries))[self.learn]
        for count, entry in zip(counts, (self.pair, self.word, self.before), strict=True):
            _, place, own = np.unique(text + entry[self.learn], return_inverse=True, return_counts=True)
            yield count[self.learn] - own[place]


def add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """Corpus counts of a part's entries, for each batch that asked; `distinct` is the part's number of learned words."""
    entries = np.concatenate([*map(unpack_sorted, rows["entries"], rows["size"])])
    times = np.concatenate([*map(unpack, rows["times"], rows["size"])])
    found, places = np.unique(entries, return_inverse=True)
    totals = np.bincount(places, times, len(found)).astype(np.int64)
    distinct = np.zeros(len(rows), np.int64)
    distinct[0] = ((totals > 0) & (found & PAIR_MARK == 0)).sum()
    sums = [pack(part) for part in np.split(totals[places], np.cumsum(rows["size"])[:-1])]
    return rows[["batch", "part", "size"]].assign(sums=sums, distinct=distinct)


def estimates(pair: np.ndarray, word: np.ndarray, before: np.ndarray, total: int) -> tuple[np.ndarray, ...]:
    """Weight row and the two shares of each token from its counts."""
    bucket = np.where(before > 0, np.log2(np.maximum(before, 1)).astype(int) + 1, 0)
    return np.minimum(bucket, BUCKETS - 1), pair / np.maximum(before, 1), word / max(1, total)


def learn_weights(seen: pd.DataFrame, equal: float) -> np.ndarray:
    """Mixture weights of each bucket of contexts by expectation-maximisation.

    seen: (bucket, n, pair_share, word_share), the shares summed over n tokens that are alike.
    """
    weights = np.tile([0.3, 0.6, 0.1], (BUCKETS, 1))
    bucket, number = seen["bucket"].to_numpy(int), seen["n"].to_numpy(float)
    shares = np.stack((seen["pair_share"] / number, seen["word_share"] / number, np.full(len(seen), equal)), axis=1)
    for _ in range(40):
        parts = weights[bucket] * shares
        parts *= (number / parts.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(bucket, part, BUCKETS) for part in parts.T], axis=1) + [0.1, 0.6, 0.3]
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def score_texts(rows: DataFrame, key: str, text: str, training: str) -> DataFrame:
    """(key, n_tokens, n_known, train_tokens, base_score, score) of every whole text.

    training: a boolean column that marks the rows to learn from. n_known counts
    tokens that occur there and train_tokens all tokens there. base_score is the
    log10 probability by single words with half a count added to each, score that
    of the mixed model. A null text is empty and has only its end.
    """
    kind = rows.select(F.col(f"`{key}`")).schema[0].dataType
    texts = rows.select(
        F.col(f"`{key}`").cast("string").alias("key"),
        F.col(f"`{text}`").alias("text"),
        F.coalesce(F.col(f"`{training}`"), F.lit(False)).alias("learn"),
    )
    parts = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    schema = "batch long, keys array<string>, learn binary, lengths binary, distinct_words long, words binary, places binary"
    batches = saved(texts.mapInArrow(number_words, schema))
    # Dealt out once, for learning the weights and for scoring.
    dealt = batches.repartition("batch")

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                asked = pd.DataFrame(Batch(row, parts).asked(), columns=["part", "size", "entries", "times"])
                yield asked.assign(batch=row.batch)

    asked = batches.mapInPandas(ask, "part long, size long, entries binary, times binary, batch long")
    sums = asked.groupBy("part").applyInPandas(add_up, "batch long, part long, size long, sums binary, distinct long")

    def count_learned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for learn, lengths in zip(frame["learn"], frame["lengths"], strict=True):
                tokens = np.frombuffer(lengths, np.int64)[np.frombuffer(learn, bool)].sum()
                yield pd.DataFrame({"tokens": [tokens]})

    total = batches.select("learn", "lengths").mapInPandas(count_learned, "tokens long").agg(F.sum("tokens")).first()[0] or 0

    def hold_out(rows: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
        batch = Batch(next(rows.itertuples()), parts)
        bucket, *shares = estimates(*batch.left_out(batch.counts(sums)), total)
        # Tokens count as alike if both shares are, to an eighth of a power of two.
        cell = bucket
        for share in shares:
            cell = cell * CELL_SIZES + np.round(-8 * np.log2(np.maximum(share, 2.0**-60))).astype(int)
        cells, places, number = np.unique(cell, return_inverse=True, return_counts=True)
        pair_share, word_share = (np.bincount(places, share, len(cells)) for share in shares)
        seen = pd.DataFrame({"cell": cells, "n": number, "pair_share": pair_share, "word_share": word_share, "distinct": 0})
        # One more cell, of no tokens, carries the number of distinct words.
        seen.loc[len(seen)] = {"cell": -1, "n": 0, "pair_share": 0, "word_share": 0, "distinct": sums["distinct"].sum()}
        return seen

    def learn(cells: pd.DataFrame) -> pd.DataFrame:
        distinct = int(cells["distinct"].sum())
        seen = cells[cells["cell"] >= 0]
        weights = learn_weights(seen.assign(bucket=seen["cell"] // CELL_SIZES**2), 1 / (distinct + 1))
        return pd.DataFrame({"weights": [weights.ravel()], "all_words": [distinct]})

    cells = "cell long, n long, pair_share double, word_share double, distinct long"
    learned = (
        dealt.groupBy("batch")
        .cogroup(sums.groupBy("batch"))
        .applyInPandas(hold_out, cells)
        .groupBy("cell")
        .agg(*(F.sum(name).alias(name) for name in ("n", "pair_share", "word_share", "distinct")))
        .groupBy()
        .applyInPandas(learn, "weights array<double>, all_words long")
    )

    def score(rows: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
        row = next(rows.itertuples())
        batch = Batch(row, parts)
        pair, word, before = batch.counts(sums)
        bucket, pair_share, word_share = estimates(pair, word, before, total)
        weight = row.weights.reshape(BUCKETS, 3)[bucket]
        mixed = weight[:, 0] * pair_share + weight[:, 1] * word_share + weight[:, 2] / (row.all_words + 1)
        base = np.log10(total + 0.5 * (row.all_words + 1))
        return pd.DataFrame(
            {
                "key": row.keys,
                "n_tokens": batch.lengths,
                "n_known": np.add.reduceat(word > 0, batch.starts, dtype=np.int64),
                "train_tokens": total,
                "base_score": np.add.reduceat(np.log10(word + 0.5) - base, batch.starts),
                "score": np.add.reduceat(np.log10(mixed), batch.starts),
            }
        )

    scores = "key string, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    ready = dealt.crossJoin(F.broadcast(learned))
    scored = ready.groupBy("batch").cogroup(sums.groupBy("batch")).applyInPandas(score, scores)
    return scored.select(F.col("key").cast(kind).alias(key), *scored.columns[1:])
