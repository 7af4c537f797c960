"""Whitening and its eigenpairs against numpy, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerlake.llm.jobs import whitened_embeddings
from tickerlake.llm.spectrum import count_above, leading_eigenpairs, tridiagonal
from tickerlake.llm.whitening import grid_vector, learn_whitening, whiten


def spectra():
    random = np.random.default_rng(3)
    turned, _ = np.linalg.qr(random.normal(size=(40, 40)))
    yield "random", np.cov(random.normal(size=(12, 90)))
    yield "repeated eigenvalues", turned @ np.diag([4.0] * 7 + [2.0] * 20 + [0.0] * 13) @ turned.T
    yield "close eigenvalues", turned @ np.diag(1 + 1e-12 * np.arange(40)) @ turned.T
    yield "steep", turned @ np.diag(10.0 ** -np.arange(40)) @ turned.T
    yield "diagonal", np.diag(np.arange(9.0))
    yield "zero", np.zeros((4, 4))
    yield "one", np.array([[3.0]])


@pytest.mark.parametrize("matrix", [pytest.param(matrix, id=name) for name, matrix in spectra()])
def test_leading_eigenpairs(matrix):
    count = min(32, len(matrix))
    expected = np.linalg.eigvalsh(matrix)[::-1]
    values, vectors = leading_eigenpairs(matrix, 32)
    assert np.abs(values - expected[:count]).max() < 1e-11
    assert np.abs(vectors.T @ vectors - np.eye(count)).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-11
    for shift in (-1.0, 0.7, 1.9, 1e6):
        assert count_above(*tridiagonal(matrix), shift) == (expected > shift).sum()


def test_whitening_of_odd_rows(spark):
    random = np.random.default_rng(8)
    rows = [(n, random.normal(size=6).tolist(), "x") for n in range(300)]
    rows += [(n, random.normal(size=3).tolist(), "x") for n in range(300, 340)]
    # Repeated rows, and vectors that cannot be used.
    rows += [rows[5], rows[5], (900, None, "x"), (901, [], "x"), (902, [1.0, None], None), (903, [float("nan")] * 6, "x")]
    table = spark.createDataFrame(rows, "id long, v array<double>, whitened string").repartition(5)
    table = table.withColumn("v", grid_vector("v", scale=1000, offset=-7))
    learned = learn_whitening(table, "v", components=4)
    assert {length: own.count for length, own in learned.items()} == {6: 302, 3: 40}
    result = whiten(table, "v", learned)
    assert result.columns == ["id", "v", "whitened"]
    found = result.collect()
    assert len(found) == len(rows)
    assert {row.id for row in found if row.whitened is None} == {900, 901, 902, 903}
    for length, components in ((6, 4), (3, 3)):
        own = [row for row in found if row.v and len(row.v) == length]
        white = np.array([row.whitened for row in own])
        assert white.shape[1] == components
        assert np.abs(white.T @ white / len(own) - np.eye(components)).max() < 1e-9
        assert learned[length].identity_error < 1e-9
        whole = np.array([row.v for row in own], float)
        covariance = np.cov(whole.T, bias=True)
        assert np.allclose(learned[length].variances, np.linalg.eigvalsh(covariance)[::-1][:components])
        assert learned[length].sums == whole.sum(axis=0).tolist()


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [2, 3]), (2, [2, 3])], "id long, v array<long>")
    assert [row.whitened for row in whiten(same, "v", learn_whitening(same, "v")).collect()] == [[], []]
    nothing = same.where(F.lit(False))
    assert learn_whitening(nothing, "v") == {}
    assert whiten(nothing, "v", {}).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whitened_embeddings_of_the_tables(spark, data_dir, folder):
    rows = whitened_embeddings(spark, f"{data_dir}/{folder}").orderBy("vec_id", "component").toPandas()
    known = spark.read.parquet(f"{data_dir}/{folder}/embeddings.parquet").where("embedding IS NOT NULL").orderBy("vec_id")
    whole = np.floor(np.stack(known.toPandas()["embedding"].to_numpy()).astype(float) * 64).astype(np.int64) + 1_000_000
    count, sums = len(whole), whole.sum(axis=0)
    covariance = np.cov(whole.T, bias=True)
    variances, axes = np.linalg.eigh(covariance)
    expected = (whole - sums / count) @ axes[:, ::-1][:, :32] / np.sqrt(variances[::-1][:32])
    assert (rows["component"].to_numpy().reshape(count, 32) == np.arange(1, 33)).all()
    assert np.abs(np.abs(rows["whitened"].to_numpy().reshape(count, 32)) - np.abs(expected)).max() < 1e-8
    deviations = ((count * whole - sums) ** 2).sum(axis=1)
    assert (rows["deviation"].to_numpy().reshape(count, 32) == deviations[:, None]).all()
    assert np.allclose(rows["explained"].to_numpy()[:32], variances[::-1][:32] / variances.sum())
    assert set(rows["n"]) == {count} and rows["identity_error"].max() < 1e-9
