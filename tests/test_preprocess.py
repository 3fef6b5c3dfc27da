"""Fitted preprocessing: statistics come from training rows only and are applied unchanged."""

from __future__ import annotations

import math
import statistics

from pyspark.sql import functions as F

from boxcast.operators.preprocess import Preprocessor, missing_values, train_medians


def _frame(spark):
    rows = [(i, "train", float(i), None if i == 3 else float(i % 2), 5.0, None) for i in range(1, 11)]
    rows += [(100 + i, "test", 1000.0 + i, None, 7.0, 1.0) for i in range(3)]
    # A NaN counts as missing.
    rows.append((200, "train", float("nan"), 1.0, 5.0, None))
    return spark.createDataFrame(rows, "id long, split string, a double, b double, c double, d double")


def test_fit_on_train_only(spark):
    df = _frame(spark)
    train = df.filter(F.col("split") == "train")
    pre = Preprocessor.fit(train, ["a", "b", "c", "d"], drop_constant=True, scale=True)
    assert pre.dropped_empty == ["d"] and pre.dropped_constant == ["c"] and pre.features == ["a", "b"]
    assert pre.medians["a"] == 5.5
    filled_a = [float(i) for i in range(1, 11)] + [5.5]
    mean = sum(filled_a) / len(filled_a)
    sd = math.sqrt(sum((v - mean) ** 2 for v in filled_a) / len(filled_a))
    out = {r["id"]: r for r in pre.transform(df, ["id"]).collect()}
    assert abs(out[200]["a"] - (5.5 - mean) / sd) < 1e-12
    assert abs(out[100]["a"] - (1000.0 - mean) / sd) < 1e-12
    assert out[101]["b"] is not None


def test_medians_are_exact_for_odd_and_even_counts(spark):
    odd = spark.range(0, 20001).select(F.col("id").cast("double").alias("x"))
    assert train_medians(odd, ["x"]) == {"x": 10000.0}
    assert train_medians(odd.filter("x > 0"), ["x"]) == {"x": 10000.5}


def test_moments_and_medians_equal_plain_ones(spark):
    columns = {
        "tied": [1.0] * 40 + [2.0] * 41, "wide": [(-1.0) ** i * 10.0**i for i in range(81)], "level": [1e9 + i / 7 for i in range(81)],
        "some": [None, float("nan"), float("inf")] * 27, "few": [None] * 79 + [3.0, 8.0], "one": [5.5] * 81,
    }
    table = spark.createDataFrame(list(zip(*columns.values(), strict=True)), ", ".join(f"{c} double" for c in columns)).repartition(5)
    pre = Preprocessor.fit(table, list(columns), drop_constant=True)
    assert (pre.dropped_empty, pre.dropped_constant, pre.features) == (["some"], ["one"], ["tied", "wide", "level", "few"])
    for c in pre.features:
        known = [v for v in columns[c] if v is not None]
        filled = known + [statistics.median(known)] * (81 - len(known))
        assert pre.medians[c] == statistics.median(known)
        assert math.isclose(pre.means[c], statistics.fmean(filled), rel_tol=1e-9)
        assert math.isclose(pre.scales[c], statistics.pstdev(filled), rel_tol=1e-6)
    assert train_medians(table.limit(0), ["one"]) == {"one": None}


def test_missing_values_of_very_many_features(spark):
    names = [f"x{i}" for i in range(1500)]
    row = F.when(F.col("id") == 0, F.lit(None)).when(F.col("id") == 1, F.lit(float("nan"))).otherwise(F.lit(1.0))
    table = spark.range(5).select(*[row.alias(c) for c in names])
    assert table.agg(F.sum(missing_values(names))).first()[0] == 3000
