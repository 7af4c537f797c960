"""Quality scores from random-indexing word vectors and a small calibrated network.

Every word has a sparse random index vector. A word's vector is its own index
vector plus those of the words that it stands beside, summed over the training
texts (random indexing). A text is the mean of its words' vectors, with its
length and the vectors' agreement; a two-layer network turns that into a
probability, whose temperature is set on rows that the training did not see.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.memory import giving_back
from tickerlake.llm.storage import saved
from tickerlake.llm.words import hash_words, mix

WORD_BITS, DIMENSIONS = 16, 48
PART_TEXTS = 100
# The sample's texts are read in so many tasks, and the word table is summed in so many parts.
SAMPLE_TASKS, TABLE_PARTS = 16, 64


def _words(texts) -> tuple[np.ndarray, np.ndarray]:
    """Each word's row in the vector table, and where the texts' words begin."""
    hashes, bounds = hash_words(texts, apart=True)
    return (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), bounds


@lru_cache(maxsize=1)
def index_vectors(seed: int = 11) -> np.ndarray:
    """Sparse random vectors: about one component in six is 1, as many are -1."""
    index = np.empty((1 << WORD_BITS, DIMENSIONS), np.int8)
    rows = 1 << 12
    for at in range(0, len(index), rows):
        cells = mix(np.arange(at * DIMENSIONS, (at + rows) * DIMENSIONS) + seed) % np.uint64(6)
        index[at : at + rows] = ((cells == 0).astype(np.int8) - (cells == 1)).reshape(-1, DIMENSIONS)
    return index


def company(parts: Iterable, reach: int = 2) -> np.ndarray:
    """For each word row, the sum of the index vectors of the words that it stands beside in the texts of all parts."""
    index = np.ascontiguousarray(index_vectors().T)
    vectors = np.zeros(index.shape, np.float32)
    for texts in parts:
        words, bounds = _words(texts)
        text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        for step in range(1, reach + 1):
            beside = text_of[step:] == text_of[:-step]
            left, right = words[:-step][beside], words[step:][beside]
            for sums, component in zip(vectors, index, strict=True):
                sums += np.bincount(left, component[right], len(sums))
                sums += np.bincount(right, component[left], len(sums))
    return np.ascontiguousarray(vectors.T)


def word_vectors(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors of all word rows, from the company they keep."""
    index = index_vectors().astype(np.float32)
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
    vectors += index / np.maximum(np.linalg.norm(index, axis=1, keepdims=True), 1e-6)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def pool(texts, vectors: np.ndarray) -> np.ndarray:
    """One row per text: the mean word vector, its length and the logarithm of the word count."""
    words, bounds = _words(texts)
    found = np.zeros((len(bounds) - 1, DIMENSIONS + 2), np.float32)
    for row, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        if end > begin:
            counts = np.unique(words[begin:end], return_counts=True)
            mean = counts[1] @ vectors[counts[0]] / (end - begin)
            found[row] = [*mean, np.linalg.norm(mean), np.log(end - begin)]
    return found


@dataclass
class QualityModel:
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.layers
        hidden = np.maximum((pooled - self.centre) / self.spread @ first + first_bias, 0)
        return (hidden @ second + second_bias)[:, 0] / self.temperature

    def score(self, texts) -> np.ndarray:
        """Probability of label 1 for each whole text."""
        return 1 / (1 + np.exp(-np.clip(self.logits(pool(texts, self.vectors)), -30, 30)))


def train_quality(texts, labels: np.ndarray) -> QualityModel:
    """Fit on texts and 0/1 labels."""
    vectors = word_vectors(company([texts]))
    return fit_network(vectors, pool(texts, vectors), labels)


def fit_network(
    vectors: np.ndarray, pooled: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 40, seed: int = 7
) -> QualityModel:
    """Fit on pooled texts and 0/1 labels; every fifth row only sets the temperature."""
    random = np.random.default_rng(seed)
    labels = np.asarray(labels, np.float32)
    fitting = np.arange(len(labels)) % 5 != 4
    spread = pooled.std(axis=0) + 1e-3
    layers = [
        random.normal(0, pooled.shape[1] ** -0.5, (pooled.shape[1], hidden)),
        np.zeros(hidden),
        random.normal(0, hidden**-0.5, (hidden, 1)),
        np.zeros(1),
    ]
    model = QualityModel(vectors, pooled.mean(axis=0), spread, [layer.astype(np.float32) for layer in layers])
    inputs = ((pooled - model.centre) / spread)[fitting]
    targets = labels[fitting]
    means, squares = ([np.zeros_like(layer) for layer in model.layers] for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(inputs))
        for at in range(0, len(order), 64):
            rows = inputs[order[at : at + 64]]
            first, first_bias, second, second_bias = model.layers
            active = np.maximum(rows @ first + first_bias, 0)
            chance = 1 / (1 + np.exp(-np.clip(active @ second + second_bias, -30, 30)))
            wrong = (chance - targets[order[at : at + 64], None]) / len(rows)
            back = (wrong @ second.T) * (active > 0)
            step += 1
            slopes = [rows.T @ back + 1e-4 * first, back.sum(axis=0), active.T @ wrong + 1e-4 * second, wrong.sum(axis=0)]
            for value, slope, mean, square in zip(model.layers, slopes, means, squares, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                value -= 0.005 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    if not fitting.all():
        logits, sign = model.logits(pooled[~fitting]), 1 - 2 * labels[~fitting]
        choices = np.geomspace(0.25, 8, 41)
        model.temperature = float(min(choices, key=lambda t: np.logaddexp(0, sign * logits / t).mean()))
    return model


def learn_quality(labelled: DataFrame, text: str, label: str, key: str, sample_rows: int = 6000) -> QualityModel:
    """Train on a random sample, fixed by a hash of the key, of about sample_rows labelled texts.

    The texts are read whole, in Spark tasks; only the word table and one row of
    numbers for each text come to the driver. Rows with a null text or label are
    left out; with none left, every text scores one half.
    """
    rows = labelled.select(
        F.xxhash64(F.lit("sample"), f"`{key}`").alias("place"),
        F.col(f"`{text}`").alias("text"),
        F.col(f"`{label}`").cast("int").alias("label"),
    ).dropna()
    share = F.pmod("place", F.lit(1_000_000)) < 1e6 * sample_rows / max(1, labelled.select(label).dropna().count())
    sample = saved(rows.where(share).repartition(SAMPLE_TASKS, "place"))

    @giving_back
    def sum_company(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = company(frame["text"].iloc[at : at + PART_TEXTS] for frame in frames for at in range(0, len(frame), PART_TEXTS))
        for number, part in enumerate(np.split(sums, TABLE_PARTS)):
            yield pd.DataFrame({"part": [number], "sums": [part.tobytes()]})

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(part, np.float32) for part in rows["sums"])
        return pd.DataFrame({"part": rows["part"].iloc[:1], "sums": [total.tobytes()]})

    table = "part long, sums binary"
    sums = sample.select("text").mapInPandas(sum_company, table).groupBy("part").applyInPandas(add_up, table).toPandas()
    if sums.empty:
        return train_quality(["", ""], np.array([0, 1]))
    vectors = word_vectors(np.frombuffer(b"".join(sums.sort_values("part")["sums"]), np.float32).reshape(-1, DIMENSIONS))
    sent = labelled.sparkSession.sparkContext.broadcast(vectors)

    @giving_back
    def pool_texts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), PART_TEXTS):
                part = frame.iloc[at : at + PART_TEXTS]
                yield part[["place", "label"]].assign(pooled=[row.tobytes() for row in pool(part["text"], sent.value)])

    found = sample.mapInPandas(pool_texts, "place long, label int, pooled binary").toPandas()
    if found.empty:
        return train_quality(["", ""], np.array([0, 1]))
    found = found.sort_values(["place", "label", "pooled"])
    pooled = np.frombuffer(b"".join(found["pooled"]), np.float32).reshape(len(found), -1)
    return fit_network(vectors, pooled, found["label"].to_numpy())


def score_quality(rows: DataFrame, text: str, model: QualityModel) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 from one half up) for every whole text.

    A null text scores as an empty one. Columns of the added names are replaced.
    """
    kept = [F.col(f"`{name}`") for name in rows.columns if name.lower() not in ("score", "predicted")]
    sent = rows.sparkSession.sparkContext.broadcast(model)

    # Only the texts of one part at a time become Python strings.
    @F.arrow_udf("score double, predicted int")
    @giving_back
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [sent.value.score(texts.slice(at, PART_TEXTS).to_pylist()) for at in range(0, len(texts), PART_TEXTS)]
            score = np.concatenate(parts or [np.zeros(0)]).astype(float)
            yield pa.StructArray.from_arrays([pa.array(score), pa.array((score >= 0.5).astype(np.int32))], ["score", "predicted"])

    return rows.select(*kept, score_texts(f"`{text}`").alias("text scored")).select(*kept, "`text scored`.*")
