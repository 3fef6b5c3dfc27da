"""Model presets reproduce textbook objectives; bundles reload and predict identically."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from boxcast.operators import models as ML


def _data(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    y = 2.0 + x @ np.array([1.5, -0.7, 0.0]) + rng.normal(scale=0.5, size=n)
    lab = (x[:, 0] - 0.5 * x[:, 1] + rng.normal(scale=0.8, size=n) > 0).astype(int)
    rows = [(i, float(a), float(b), float(c), float(t), int(k)) for i, ((a, b, c), t, k) in enumerate(zip(x, y, lab))]
    # One row with a missing feature: filled by the training median.
    rows.append((n, None, 0.1, 0.2, 1.0, 1))
    return spark.createDataFrame(rows, "id long, a double, b double, c double, y double, k int")


def test_ridge_matches_closed_form(spark):
    df = _data(spark)
    m = ML.fit_model(ML.ridge("ridge", alpha=10.0), df, ["a", "b", "c"], "y", scale=True)
    pdf = m.pre.transform(df, ["y"]).toPandas()
    x = pdf[["a", "b", "c"]].to_numpy()
    y = pdf["y"].to_numpy()
    xc, yc = x - x.mean(axis=0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + 10.0 * np.eye(3), xc.T @ yc)
    got = m.model_stage().coefficients.toArray()
    assert np.allclose(got, w, atol=1e-8)


def test_logistic_matches_newton_solution(spark):
    df = _data(spark)
    m = ML.fit_model(ML.logistic("lr", C=1.0, max_iter=500), df, ["a", "b", "c"], "k", scale=True)
    pdf = m.pre.transform(df, ["k"]).toPandas()
    x = np.c_[np.ones(len(pdf)), pdf[["a", "b", "c"]].to_numpy()]
    y = pdf["k"].to_numpy()
    w = np.zeros(4)
    pen = np.diag([0.0, 1.0, 1.0, 1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        grad = x.T @ (p - y) + pen @ w
        hess = x.T @ (x * (p * (1 - p))[:, None]) + pen
        w -= np.linalg.solve(hess, grad)
    got = np.r_[m.model_stage().intercept, m.model_stage().coefficients.toArray()]
    assert np.allclose(got, w, atol=1e-4)


def test_bundle_round_trip(spark, tmp_path):
    df = _data(spark)
    m = ML.fit_model(ML.boosted_classifier("gb", trees=5), df, ["a", "b", "c"], "k", scale=True)
    path = str(tmp_path / "bundle")
    m.save(path)
    back = ML.FittedModel.load(spark, path)
    assert back.features == m.features
    a = m.score(df, ["id"]).orderBy("id").collect()
    b = back.score(df, ["id"]).orderBy("id").collect()
    assert a == b
    assert all(0.0 <= r["prob"] <= 1.0 for r in b)


def test_trees_beat_a_constant(spark):
    df = _data(spark)
    m = ML.fit_model(ML.forest_regressor("rf", trees=20, depth=5), df, ["a", "b", "c"], "y")
    err = m.score(df, ["y"]).select(F.avg(F.pow(F.col("pred") - F.col("y"), 2))).first()[0]
    var = df.select(F.var_pop("y")).first()[0]
    assert err < 0.5 * var
