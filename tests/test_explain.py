"""Importance tables and waterfalls on hand-made attributions."""

from __future__ import annotations

from pyspark.sql import functions as F

from boxcast.plans.explain import mean_abs_attribution, top_features, waterfall


def test_top_features_ignores_unusable_values(spark):
    # Importances typed as text, as a results file read back as text would give them.
    df = spark.createDataFrame(
        [("a", "0.5"), ("b", "abc"), ("c", None), ("d", "0.5"), ("e", "NaN"), ("f", "0.9"), ("g", "-1")],
        "feature string, importance string",
    )
    got = [(r["rank"], r["feature"], r["importance"]) for r in top_features(df, 3).orderBy("rank").collect()]
    assert got == [(1, "f", 0.9), (2, "a", 0.5), (3, "d", 0.5)]


def test_waterfall_pools_the_rest(spark):
    attr = spark.createDataFrame(
        [(1, f"f{i:02d}", float(i if i % 2 else -i)) for i in range(1, 21)] + [(2, "f01", 0.3)],
        "gameid long, feature string, attribution double",
    )
    got = waterfall(attr, "gameid", F.lit(0.5), lines=15).orderBy("gameid", "line").collect()
    one = [r for r in got if r["gameid"] == 1]
    assert [r["line"] for r in one] == list(range(16))
    assert one[0]["feature"] == "base" and one[0]["value"] == 0.5
    assert one[1]["feature"] == "f20" and one[15]["feature"] == "other"
    assert abs(one[15]["value"] - sum(float(i if i % 2 else -i) for i in range(1, 7))) < 1e-12
    two = [r for r in got if r["gameid"] == 2]
    assert [(r["line"], r["feature"]) for r in two] == [(0, "base"), (1, "f01")]


def test_mean_abs_attribution_ranks(spark):
    attr = spark.createDataFrame([(1, "a", -2.0), (2, "a", 0.0), (1, "b", 0.5), (2, "b", 0.5)],
                                 "gameid long, feature string, attribution double")
    got = [(r["rank"], r["feature"], r["mean_abs_attribution"]) for r in mean_abs_attribution(attr, 5).orderBy("rank").collect()]
    assert got == [(1, "a", 1.0), (2, "b", 0.5)]


def test_permutation_importance_ignored_feature_is_zero(spark):
    import numpy as np

    from boxcast.operators import models as ML
    from boxcast.plans.explain import permutation_importance

    rng = np.random.default_rng(1)
    a = rng.normal(size=300)
    rows = [(i, float(a[i]), float(rng.normal()), int(a[i] + 0.3 * rng.normal() > 0)) for i in range(300)]
    df = spark.createDataFrame(rows, "gameid long, a double, b double, y int")
    model = ML.fit_model(ML.boosted_classifier("gb", trees=3, depth=1), df, ["a", "b"], "y", scale=True)
    used = model.model_stage().featureImportances.toArray()
    got = {r["feature"]: r for r in permutation_importance(model, df, "y", repeats=3).collect()}
    assert set(got) == {"a", "b"}
    assert got["a"]["importance_mean"] > 0.1
    if used[1] == 0.0:
        assert got["b"]["importance_mean"] == 0.0 and got["b"]["importance_std"] == 0.0
