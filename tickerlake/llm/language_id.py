"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over the UTF-8 bytes of a fixed-length window;
each filter's strongest response feeds a softmax over the languages. The network
is trained in numpy on a bounded sample of labelled texts and then applied to
every window of every whole text; a text's language has the highest mean
log-probability over its windows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.memory import giving_back

LETTER = re.compile(r"[^\W\d_]")
UNKNOWN = "und"
BATCH_WINDOWS = 256


@dataclass
class ByteNetwork:
    """filters[i]: (width, 256, count) responses of byte values at each place of a filter."""

    languages: list[str]
    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray
    window: int

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in each window, and where it is."""
        best, places = [], []
        for weights in self.filters:
            steps = windows.shape[1] - len(weights) + 1
            found = weights[0][windows[:, :steps]]
            for place in range(1, len(weights)):
                found += weights[place][windows[:, place : place + steps]]
            at = found.argmax(axis=1)
            places.append(at)
            best.append(np.take_along_axis(found, at[:, None], axis=1)[:, 0])
        return np.maximum(np.concatenate(best, axis=1), 0), np.concatenate(places, axis=1)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        scores = self.responses(windows)[0] @ self.output + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language of a whole text and its probability; `und` and 0 for a text without letters, or if none was learned."""
        if not self.languages or not text or not LETTER.search(text):
            return UNKNOWN, 0.0
        windows, total = cut_windows(text, self.window), 0.0
        for at in range(0, len(windows), BATCH_WINDOWS):
            total = total + self.log_probabilities(windows[at : at + BATCH_WINDOWS]).sum(axis=0)
        mean = np.exp(total / len(windows))
        best = int(mean.argmax())
        return self.languages[best], float(mean[best] / mean.sum())


def cut_windows(text: str, window: int) -> np.ndarray:
    """The text's bytes in rows of `window`; the last row is filled up with spaces."""
    data = text.encode("utf-8", "surrogatepass")
    count = max(1, -(-len(data) // window))
    return np.frombuffer(data.ljust(count * window), np.uint8).reshape(count, window)


def train_network(
    windows: np.ndarray,
    labels: list[str],
    widths: tuple[int, ...] = (2, 3, 4),
    filters: int = 16,
    epochs: int = 12,
    rate: float = 0.01,
    seed: int = 7,
) -> ByteNetwork:
    """Fit the network by Adam on equally long windows of bytes and their languages."""
    random = np.random.default_rng(seed)
    languages, targets = np.unique(np.array(labels, dtype=str), return_inverse=True)
    weights = [random.normal(0, 0.1, (width, 256, filters)).astype(np.float32) for width in widths]
    output = random.normal(0, 0.1, (filters * len(widths), len(languages))).astype(np.float32)
    network = ByteNetwork(languages.tolist(), weights, output, np.zeros(len(languages), np.float32), windows.shape[1])
    parameters = [*weights, output, network.bias]
    means = [np.zeros_like(p) for p in parameters]
    squares = [np.zeros_like(p) for p in parameters]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(windows))
        for at in range(0, len(order), 64):
            chosen = order[at : at + 64]
            bytes_, hidden_places = windows[chosen], network.responses(windows[chosen])
            hidden, places = hidden_places
            scores = hidden @ output + network.bias
            wrong = np.exp(scores - scores.max(axis=1, keepdims=True))
            wrong /= wrong.sum(axis=1, keepdims=True)
            wrong[np.arange(len(chosen)), targets[chosen]] -= 1
            wrong /= len(chosen)
            back = (wrong @ output.T) * (hidden > 0)
            slopes = []
            for number, kernel in enumerate(weights):
                slope = np.zeros_like(kernel)
                own = slice(number * filters, (number + 1) * filters)
                for place in range(len(kernel)):
                    met = np.take_along_axis(bytes_, places[:, own] + place, axis=1)
                    np.add.at(slope[place], (met, np.arange(filters)), back[:, own])
                slopes.append(slope)
            slopes += [hidden.T @ wrong, wrong.sum(axis=0)]
            step += 1
            for value, slope, mean, square in zip(parameters, slopes, means, squares, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return network


def learn_languages(
    labelled: DataFrame, text: str, language: str, key: str, per_language: int = 1000, window: int = 256
) -> ByteNetwork:
    """Train on up to about per_language windows of each language, drawn from all windows of all its texts.

    The sample is the only thing that comes to the driver: a random share of each
    language's windows, fixed by a hash of the key and the window's place. Every
    language is learned, so languages, each an output of the network, have to be
    few enough for memory. Rows without a language or letters are left out;
    without any other row the network knows no language and names none.
    """
    known = F.col(f"`{language}`").isNotNull() & F.col(f"`{text}`").rlike(r"\p{L}")
    rows = labelled.where(known).select(
        F.col(f"`{key}`").alias("key"),
        F.col(f"`{language}`").alias("language"),
        F.col(f"`{text}`").cast("binary").alias("bytes"),
        F.ceil(F.octet_length(f"`{text}`") / window).alias("windows"),
    )
    counts = rows.groupBy("language").agg(F.sum("windows").alias("all_windows"))
    draw = F.pmod(F.xxhash64(F.lit("sample"), "key", "place"), F.lit(1_000_000))
    sample = (
        rows.join(F.broadcast(counts), "language")
        .withColumn("place", F.explode(F.sequence(F.lit(0).cast("long"), F.col("windows") - 1)))
        .where(draw < F.lit(1e6 * per_language) / F.col("all_windows"))
        .select("key", "language", "place", F.substring("bytes", F.col("place").cast("int") * window + 1, F.lit(window)).alias("part"))
        .toPandas()
        .sort_values(["key", "language", "place", "part"])
    )
    if sample.empty:
        return ByteNetwork([], [], np.zeros((0, 0)), np.zeros(0), window)
    windows = np.frombuffer(b"".join(bytes(part).ljust(window) for part in sample["part"]), np.uint8)
    return train_network(windows.reshape(-1, window), sample["language"].tolist())


def identify_languages(rows: DataFrame, text: str, network: ByteNetwork) -> DataFrame:
    """Add `lang_pred` and `score` (0 to 1) from every whole text; columns of these names are replaced.

    A null text, or one without any letter, is `und` with score 0, and so is
    every text if the network has learned no language.
    """
    kept = [F.col(f"`{name}`") for name in rows.columns if name.lower() not in ("lang_pred", "score")]
    model = rows.sparkSession.sparkContext.broadcast(network)

    # Only one text at a time becomes a Python string.
    @F.arrow_udf("lang_pred string, score double")
    @giving_back
    def name_texts(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            found = [model.value.predict(value.as_py()) for value in texts]
            names, scores = pa.array([name for name, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())
            yield pa.StructArray.from_arrays([names, scores], ["lang_pred", "score"])

    return rows.select(*kept, name_texts(f"`{text}`").alias("text named")).select(*kept, "`text named`.*")
