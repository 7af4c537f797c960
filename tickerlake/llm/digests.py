"""Digests of texts that are spread over many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame


def line_digests(rows: DataFrame, key: str, order: list[str], line: str) -> DataFrame:
    """(key, sha256) of each key's lines in the given order, joined by newlines, in UTF-8.

    The lines of a key are sorted by Spark and hashed as they stream by, so they
    need not fit in memory together. Null keys and keys without rows have no digest.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key_now, total = None, None
        for batch in batches:
            done = []
            for key_next, text in zip(batch["key"], batch["line"], strict=True):
                if total is not None and key_next == key_now:
                    total.update(b"\n")
                else:
                    if total is not None:
                        done.append((key_now, total.hexdigest()))
                    key_now, total = key_next, hashlib.sha256()
                total.update(text.encode("utf-8", "surrogatepass"))
            yield pd.DataFrame(done, columns=["key", "sha256"])
        if total is not None:
            yield pd.DataFrame([(key_now, total.hexdigest())], columns=["key", "sha256"])

    wanted = rows.selectExpr(f"`{key}` AS key", *[f"`{name}`" for name in order], f"`{line}` AS line")
    # A key's lines are neighbours in one partition, so a digest is done when the next key begins.
    ordered = wanted.where("key IS NOT NULL").repartition("key").sortWithinPartitions("key", *order)
    kind = wanted.schema["key"].dataType.simpleString()
    return ordered.mapInPandas(digest, f"key {kind}, sha256 string").withColumnRenamed("key", key)
