"""Evaluation aggregates against brute-force definitions on hand-made forecasts."""

from __future__ import annotations

import itertools
import math

from boxcast.operators import metrics as M


def _forecast(spark):
    # Ties in p on purpose, a certain positive and a certain negative.
    rows = [(1, 1, 0.9), (2, 0, 0.9), (3, 1, 0.6), (4, 0, 0.3), (5, 1, 0.3), (6, 0, 0.05), (7, 1, 1.0), (8, 0, 0.0),
            (9, 1, 0.55), (10, 0, 0.45)]
    return rows, spark.createDataFrame(rows, "id int, y int, p double").selectExpr("*", "cast(p >= 0.5 as int) as pred")


def test_auc_counts_ties_half(spark):
    rows, df = _forecast(spark)
    pos = [p for _, y, p in rows if y == 1]
    neg = [p for _, y, p in rows if y == 0]
    want = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg)) / (len(pos) * len(neg))
    got = M.roc_auc(df, "y", "p").first()["roc_auc"]
    assert abs(got - want) < 1e-12


def test_auc_is_null_with_one_class(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.7)], "y int, p double")
    assert M.roc_auc(df, "y", "p").first()["roc_auc"] is None


def test_classification_metrics(spark):
    rows, df = _forecast(spark)
    r = M.classification_metrics(df, "y", "p", "pred").first()
    tp = sum(1 for _, y, p in rows if y == 1 and p >= 0.5)
    fp = sum(1 for _, y, p in rows if y == 0 and p >= 0.5)
    fn = sum(1 for _, y, p in rows if y == 1 and p < 0.5)
    tn = sum(1 for _, y, p in rows if y == 0 and p < 0.5)
    assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (tp, fp, fn, tn)
    prec, rec = tp / (tp + fp), tp / (tp + fn)
    assert abs(r["f1"] - 2 * prec * rec / (prec + rec)) < 1e-12
    eps = 1e-15
    ll = sum(-(y * math.log(min(max(p, eps), 1 - eps)) + (1 - y) * math.log(1 - min(max(p, eps), 1 - eps)))
             for _, y, p in rows) / len(rows)
    assert abs(r["log_loss"] - ll) < 1e-9
    assert abs(r["brier"] - sum((p - y) ** 2 for _, y, p in rows) / len(rows)) < 1e-12


def test_calibration_bins_are_right_closed(spark):
    df = spark.createDataFrame([(0, 0.1), (1, 0.10001), (1, 0.95), (0, 0.0)], "y int, p double")
    got = {r["bin"]: r["rows"] for r in M.calibration_table(df, "y", "p").collect()}
    assert got == {0: 2, 1: 1, 9: 1}


def test_regression_metrics_constant_label(spark):
    df = spark.createDataFrame([(5.0, 5.0), (5.0, 6.0)], "a double, p double")
    r = M.regression_metrics(df, "a", "p", (1,)).first()
    assert r["r2"] == 0.0 and r["mae"] == 0.5 and r["within_1"] == 1.0
