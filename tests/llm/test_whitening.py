"""Whitened embeddings against a dense eigendecomposition."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from jobsift.llm import whitening


def check(rows, ids, x, components=8):
    """``rows`` equal what the whole covariance matrix of ``x`` gives."""
    n, sums = len(x), [sum(int(v) for v in column) for column in x.T]
    centred = np.array([[(n * int(v) - s) / n for v, s in zip(row, sums, strict=True)] for row in x])
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    got = rows.sort_values(["vec_id", "component"])
    order = np.argsort(ids, kind="stable")
    assert got.vec_id.tolist() == np.repeat(np.array(ids)[order], len(values)).tolist()
    assert got.component.tolist() == list(range(1, len(values) + 1)) * n
    assert set(got.n) == {n} and got.identity_error.max() < 1e-9
    exact = [sum((n * int(v) - s) ** 2 for v, s in zip(x[i], sums, strict=True)) for i in order]
    assert got.deviation.tolist()[:: len(values)] == exact
    np.testing.assert_allclose(got.explained.to_numpy()[: len(values)], values / np.trace(covariance), rtol=1e-10)
    white = got.whitened.to_numpy().reshape(n, -1)
    want = (centred @ axes / np.sqrt(values))[order]
    sign = np.sign((white * want).sum(axis=0))
    np.testing.assert_allclose(white * sign, want, atol=1e-7)


def test_embeddings(spark, sf01):
    table = pd.read_parquet(os.path.join(sf01, "embeddings.parquet"))
    good = table[[v is not None and all(c is not None and math.isfinite(c) for c in v) for v in table.embedding]]
    x = np.array([[math.floor(1024 * float(c)) + 100_000 for c in v] for v in good.embedding])
    check(whitening.run_whitening(spark, sf01).toPandas(), good.vec_id.tolist(), x)


def test_few_dimensions_and_repeated_rows(spark):
    x = np.array([[1, 5], [2, 3], [2, 3], [9, -4], [0, 0]])
    df = spark.createDataFrame([(i % 3, row.tolist(), "x") for i, row in enumerate(x)], "vec_id int, x array<bigint>, n string")
    rows = whitening.whiten(df, "vec_id", "x").toPandas()
    assert len(rows) == 10 and set(rows.component) == {1, 2}
    check(whitening.whiten(df.selectExpr("x[0] vec_id", "x").filter("vec_id <> 2"), "vec_id", "x").toPandas(), [1, 9, 0], x[[0, 3, 4]], 2)


def test_odd_vectors(spark):
    nan, inf = math.nan, math.inf
    rows = [(1, None), (2, [1.0, None]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [1.0, 2.0]), (6, [0.5, 9.0]), (7, []), (8, [1.0])]
    df = spark.createDataFrame(rows, "vec_id int, v array<float>").filter(whitening.usable(whitening.F.col("v")))
    assert sorted(r.vec_id for r in df.collect()) == [5, 6, 7, 8]
    df = df.select("vec_id", whitening.on_grid(whitening.F.col("v")).alias("v"))
    got = whitening.whiten(df, "vec_id", "v").collect()
    assert {(r.vec_id, r.component, r.whitened is None) for r in got} == {(5, 1, False), (5, 2, True), (6, 1, False), (6, 2, True)}
    assert whitening.whiten(df.limit(0), "vec_id", "v").collect() == []
    same = whitening.whiten(spark.createDataFrame([(1, [2, 3]), (2, [2, 3])], "a int, b array<bigint>"), "a", "b").collect()
    assert all(r.whitened is None and r.deviation == 0 and r.explained == 0 for r in same) and len(same) == 4
    far = spark.createDataFrame([(1, [2**50]), (2, [0])], "a int, b array<bigint>")
    assert {r.deviation for r in whitening.whiten(far, "a", "b").collect()} == {None}


@pytest.mark.parametrize("width", [3, 40, 200])
def test_eigenpairs_of_dense_matrices(width):
    rng = np.random.default_rng(width)
    a = rng.standard_normal((width, 3 * width)) * np.arange(1, width + 1)[:, None] ** 0.5
    a = a @ a.T
    values, vectors = whitening.leading_eigenpairs(lambda v: a @ v, width, 8)
    np.testing.assert_allclose(values, np.linalg.eigvalsh(a)[::-1][:8], rtol=1e-12)
    np.testing.assert_allclose(a @ vectors, vectors * values, atol=1e-11 * values[0])
