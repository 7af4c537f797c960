"""Document fingerprints by winnowing.

Every run of `gram` characters has a hash; of each `window` neighbouring hashes
the smallest is kept, the rightmost one on ties. Two texts that share a passage
of at least `gram + window - 1` characters therefore share a fingerprint entry,
wherever the passage stands; the kept positions say where.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.llm.words import mix

# With these, any shared passage of 31 characters leaves a common entry, so short texts can be compared too.
GRAM, WINDOW = 16, 16
BASE = np.array([0x9E3779B97F4A7C15], np.uint64)
LOW = np.uint64(0xFFFFFFFF)


def gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """32-bit hash of every run of `gram` code points; of the whole text if it is shorter."""
    gram = min(gram, len(codes))
    hashes = np.zeros(len(codes) - gram + 1, np.uint64)
    runs, span, done, factor = codes.astype(np.uint64) + np.uint64(1), 1, 0, BASE
    while gram:  # runs holds hashes of runs of length span; those in gram's binary form are strung together
        if gram & 1:
            hashes = hashes * factor + runs[done : done + len(hashes)]
            done += span
        gram >>= 1
        if gram:
            runs = runs[:-span] * factor + runs[span:]
            span, factor = span * 2, factor * factor
    return mix(hashes) >> np.uint64(32)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Positions (ascending) and hashes of a text's fingerprint; an empty text has none."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = gram_hashes(codes, gram)
    # The least of these values is the smallest hash, and of equal ones the last.
    least = hashes << np.uint64(32) | (LOW - np.arange(len(hashes), dtype=np.uint64))
    span, window = 1, min(window, len(hashes))
    while span * 2 <= window:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < window:
        least = np.minimum(least[: span - window], least[window - span :])
    least = least[np.concatenate(([True], least[1:] != least[:-1]))]
    return (LOW - (least & LOW)).astype(np.int64), (least >> np.uint64(32)).astype(np.int64)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Jaccard similarity of two fingerprints' hashes; 1 if both are empty."""
    one, other = np.unique(one), np.unique(other)
    shared = len(np.intersect1d(one, other, assume_unique=True))
    return shared / (len(one) + len(other) - shared) if len(one) or len(other) else 1.0


def fingerprint_texts(rows: DataFrame, text: str, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Add `fingerprint`, an array of (position, hash), for every whole text.

    Positions count characters from 0. Equal texts have equal fingerprints; a
    null or empty text has an empty one, and a text shorter than a run has one
    entry for all of it. A column named fingerprint is replaced.
    """
    kept = [F.col(f"`{name}`") for name in rows.columns if name.lower() != "fingerprint"]
    given = rows.select(*kept, F.col(f"`{text}`").alias("text to wind"))
    entry = T.StructType([T.StructField("position", T.LongType()), T.StructField("hash", T.LongType())])
    schema = T.StructType([*given.schema.fields[:-1], T.StructField("fingerprint", T.ArrayType(entry))])

    def compute(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = []
            for value in part["text to wind"]:
                places, hashes = winnow(value or "", gram, window)
                found.append([{"position": p, "hash": h} for p, h in zip(places.tolist(), hashes.tolist(), strict=True)])
            yield part.iloc[:, :-1].assign(fingerprint=found)

    return given.mapInPandas(compute, schema)


def beside_next(rows: DataFrame, key: str, text: str, run_length: int = 5000) -> DataFrame:
    """(part, last, key, known, text): the rows dealt so that each one meets the row that follows in descending order of keys.

    A part holds a range of keys, in descending order, and ends with a copy
    (`last`) of the row that follows: the first row of the next part, or, after
    the smallest key, the row with the largest. Rows without a key (not `known`)
    follow the smallest key, and rows of equal keys are in the order of their
    texts; null texts are empty. The ranges' borders, at most a million (8 MB),
    come from a pass over the keys alone, so every text travels once.
    """
    texts = rows.select(
        F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(-(2**63))).alias("key"),
        F.col(f"`{key}`").isNotNull().alias("known"),
        F.coalesce(f"`{text}`", F.lit("")).alias("text"),
    )
    ranges = min(1_000_000, texts.count() // run_length + 1)
    dealt = texts.select("key").repartitionByRange(ranges, "key").groupBy(F.spark_partition_id()).agg(F.max("key").alias("top"))
    tops = rows.sparkSession.sparkContext.broadcast(np.unique(dealt.toPandas()["top"].to_numpy(np.int64)))

    def deal(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in parts:
            part = np.searchsorted(tops.value, rows["key"])
            rows = rows.assign(part=part, last=False)
            borders = rows[tops.value[part] == rows["key"]] if len(rows) else rows
            yield rows
            yield borders.assign(part=(borders["part"] + 1) % max(1, len(tops.value)), last=True)

    parted = texts.mapInPandas(deal, "key long, known boolean, text string, part long, last boolean")
    return parted.repartition("part").sortWithinPartitions("part", "last", F.desc("key"), F.desc("known"), "text")


def compare_edits(rows: DataFrame, key: str, text: str, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """How a text's fingerprint withstands an edit of its second half.

    In the edited text the last half of the characters is replaced by the first
    as many (or all) of the next row's text, in descending order of keys and
    round from the smallest to the largest. Rows of equal keys are in the order
    of their texts, and rows with a null key come after the smallest. Returns for
    every row its key, n_chars, edited_sha256, the fingerprints of both texts
    (their hashes in hex, in order), their likeness (near_edited, and near_next
    for the next row's), and positions: where in the text each hash of its
    fingerprint begins, in characters from 0.
    """
    names = ["key", "known", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "positions"]

    def compute(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for rows in parts:
            found = []
            for part, last, *name, value in zip(*(rows[c] for c in ("part", "last", "key", "known", "text")), strict=True):
                places, own = winnow(value, gram, window)
                if held and held[:2] == (part, False):
                    *_, before, first, positions, marks = held
                    half = len(first) // 2
                    edited = first[: len(first) - half] + value[:half]
                    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                    changed = winnow(edited, gram, window)[1]
                    near = likeness(marks, changed), likeness(marks, own)
                    found.append((*before, len(first), digest, in_hex(marks), in_hex(changed), *near, positions))
                held = part, last, name, value, places, own
            yield pd.DataFrame(found, columns=names)

    schema = (
        "key long, known boolean, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double, positions array<long>"
    )
    compared = beside_next(rows, key, text).mapInPandas(compute, schema)
    return compared.select(F.when(F.col("known"), F.col("key")).alias(key), *names[2:])


def in_hex(hashes: np.ndarray) -> str:
    """A fingerprint's hashes as words of eight hexadecimal digits."""
    return hashes.astype(">u4").tobytes().hex(" ", 4)
