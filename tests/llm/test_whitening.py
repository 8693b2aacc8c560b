"""Whitening against a direct eigendecomposition, over vectors made up for the test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rostermill.llm.whitening import Centre, fixed_point, whiten


def vectors(kind, rows=400, width=40):
    make = np.random.default_rng(7)
    x = make.standard_normal((rows, width))
    if kind == "flat":
        return x
    if kind == "steep":
        return x * np.geomspace(1, 1e-3, width)
    if kind == "one empty direction":
        x[:, 3] = 0.25
        return x
    if kind == "few rows":
        return x[:5]
    return np.repeat(x[:1], rows, axis=0)


@pytest.mark.parametrize("kind", ["flat", "steep", "one empty direction", "few rows", "equal"])
def test_components(spark, kind):
    data = vectors(kind)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "id long, v array<double>").repartition(3)
    out, fit = whiten(df.select("id", fixed_point(F.col("v")).alias("vector")))
    got = {r["id"]: r for r in out.collect()}
    x = np.floor(1024 * data).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, turns = np.linalg.eigh(np.cov((x - 100_000).T, bias=True))
    real = [i for i in np.argsort(-values)[:8] if values[i] > 1e-9 * max(values.max(), 1)]
    assert len(got) == n and len(fit.variances) == len(real) == {"few rows": 4, "equal": 0}.get(kind, 8)
    assert fit.identity_error < 1e-9 and np.allclose(fit.explained * max(values.sum(), 1), values[real], rtol=1e-9)
    assert all(got[i]["deviation"] == sum((n * int(c) - int(s)) ** 2 for c, s in zip(x[i], sums)) for i in got)
    whitened = np.array([got[i]["whitened"] for i in range(n)]).reshape(n, -1)
    expected = (x - sums / n) @ turns[:, real] / np.sqrt(values[real])
    assert np.allclose(np.abs(whitened), np.abs(expected), atol=1e-6)


def test_unusable_vectors_are_dropped(spark):
    rows = [(1, [0.5, 1.0], 9), (1, [0.5, 1.0], 9), (2, None, 9), (3, [None, 1.0], 9), (4, [math.nan, 1.0], 9), (5, [math.inf, 0.0], 9),
            (6, [1e30, 0.0], 9), (7, [], 9), (8, [1.0], 9), (None, [-2.0, 0.25], None)]
    df = spark.createDataFrame(rows, "id long, v array<double>, deviation int")
    out, fit = whiten(df.withColumn("vector", fixed_point(F.col("v"))).drop("v"))
    assert out.columns == ["id", "whitened", "deviation"] and fit.centre.rows == 3
    assert sorted(r["id"] or 0 for r in out.collect()) == [0, 1, 1]
    none, fit = whiten(df.where("id = 2").withColumn("vector", fixed_point(F.col("v"))))
    assert fit is None and none.count() == 0 and "whitened" in none.columns


def test_deviations_beyond_64_bits():
    x = np.array([[2 ** 58, 0], [0, 0], [1, 3]])
    centre = Centre(3, np.array([0, 1]), np.array([1, 0]))
    assert centre.deviations(x)[0] is None
    assert centre.deviations(x)[1:] == [(0 - 1) ** 2 + 9, (3 - 1) ** 2 + 36]
