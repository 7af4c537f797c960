"""Whitening embeddings: uncorrelated components of equal variance, the leading ones first.

Spark adds up the sums and then the centred products of all vectors, each task its
own share; only one matrix of dimension x dimension reaches the driver, where
spectrum slicing finds the leading axes. Entries are put on a grid of whole
numbers first, so that their sums are exact and do not depend on how rows are
spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.columns import pack, unpack
from tickerlake.llm.spectrum import leading_eigenpairs

# Axes whose variance is a smaller share of the total than this hold nothing but rounding.
LEAST_SHARE = 1e-10


@dataclass(frozen=True)
class Whitening:
    """What the vectors of one length share: their number, sums, leading axes and the variance along each."""

    count: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    # Largest entry by which the covariance of the whitened vectors differs from the identity.
    identity_error: float = 0.0

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.centre(vectors) @ (self.axes / np.sqrt(self.variances))

    def centre(self, vectors: np.ndarray) -> np.ndarray:
        return vectors - np.array(self.sums, float) / self.count


def grid_vector(vector: str, scale: int = 64, offset: int = 1_000_000) -> Column:
    """Entries as whole numbers floor(scale * entry) + offset; NULL for a vector that is null, empty or not finite throughout."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long") + offset)
    return F.when((F.size(vector) > 0) & finite, whole)


def _matrices(vectors: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, positions, matrix) for the vectors of each length in a batch."""
    lengths = vectors.map(len).to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield int(length), rows, np.stack(vectors.iloc[rows].to_list())


def _sums(vectors: DataFrame) -> dict[int, tuple[int, list[int]]]:
    """Number and exact sums of the vectors of each length."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, totals = {}, {}
        for batch in batches:
            for length, _, matrix in _matrices(batch["vector"]):
                counts[length] = counts.get(length, 0) + len(matrix)
                totals[length] = totals.get(length, 0) + matrix.sum(axis=0)
        for length, total in totals.items():
            yield pd.DataFrame({"length": length, "place": np.arange(length), "count": counts[length], "total": total})

    parts = vectors.mapInPandas(add, "length int, place int, count long, total long")
    rows = parts.groupBy("length", "place").agg(F.sum("count").alias("n"), F.sum("total").alias("total"))
    found: dict[int, tuple[int, list[int]]] = {}
    for row in rows.orderBy("length", "place").collect():
        found.setdefault(row.length, (row.n, []))[1].append(row.total)
    return found


def _covariances(vectors: DataFrame, centres: dict[int, Whitening], whitened: bool) -> dict[int, np.ndarray]:
    """Covariance of the centred or the whitened vectors of each length; each task sends one row for every entry."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        products = {}
        for batch in batches:
            for length, _, matrix in _matrices(batch["vector"]):
                own = centres[length].apply(matrix) if whitened else centres[length].centre(matrix)
                products[length] = products.get(length, 0) + own.T @ own
        for length, product in products.items():
            yield pd.DataFrame({"length": length, "entry": np.arange(product.size), "product": product.ravel()})

    parts = vectors.mapInPandas(add, "length int, entry int, product double")
    rows = parts.groupBy("length", "entry").agg(F.sum("product").alias("product")).toPandas()
    found = {}
    for length, own in rows.groupby("length"):
        size = round(len(own) ** 0.5)
        found[length] = own.sort_values("entry")["product"].to_numpy().reshape(size, size) / centres[length].count
    return found


def learn_whitening(vectors: DataFrame, vector: str, components: int = 32) -> dict[int, Whitening]:
    """The whitening of each vector length, learned from all vectors of whole numbers that are not null.

    The axes are numbered by falling variance. There are fewer than `components`
    if the vectors are shorter or vary in fewer directions, and none if they are
    all equal. The number of different lengths is taken to be small.
    """
    vectors = vectors.where(F.col(f"`{vector}`").isNotNull()).select(F.col(f"`{vector}`").alias("vector"))
    nothing = np.zeros(0)
    centres = {n: Whitening(count, sums, nothing, nothing, 0.0) for n, (count, sums) in _sums(vectors).items()}
    learned = {}
    for length, covariance in _covariances(vectors, centres, whitened=False).items():
        variances, axes = leading_eigenpairs((covariance + covariance.T) / 2, components)
        total = float(np.trace(covariance))
        real = variances > LEAST_SHARE * total
        learned[length] = replace(centres[length], axes=axes[:, real], variances=variances[real], total_variance=total)
    for length, checked in _covariances(vectors, learned, whitened=True).items():
        error = float(np.abs(checked - np.eye(len(checked))).max())
        learned[length] = replace(learned[length], identity_error=error)
    return learned


def whitening_facts(spark: SparkSession, learned: dict[int, Whitening]) -> DataFrame:
    """One row per vector length: number and sums of the vectors, each axis's share of the variance, and the identity error."""
    rows = [
        (length, own.count, own.sums, (own.variances / own.total_variance).tolist(), own.identity_error)
        for length, own in learned.items()
    ]
    return spark.createDataFrame(rows, "length int, n long, sums array<long>, explained array<double>, identity_error double")


def whiten(rows: DataFrame, vector: str, learned: dict[int, Whitening]) -> DataFrame:
    """Add `whitened`, the components of each vector of whole numbers; a null vector gives null.

    Every other column stays as it is; a column named `whitened` is replaced.
    Repeated rows give repeated results.
    """

    @F.pandas_udf("array<double>")
    def components(vectors: pd.Series) -> pd.Series:
        result = pd.Series([None] * len(vectors), dtype=object)
        known = np.flatnonzero(vectors.notna())
        if len(known):
            for length, places, matrix in _matrices(vectors.iloc[known]):
                for place, own in zip(known[places], learned[length].apply(matrix), strict=True):
                    result.iat[place] = own
        return result

    packed = pack(rows, vector=F.col(f"`{vector}`"))
    return unpack(packed.withColumn("whitened", components("vector")), "whitened")
