"""Why the home-win models decide as they do: importances and per-game attributions.

* impurity importance of a balanced forest fitted on the date split;
* permutation importance of the deployed model (test AUC drop when one
  feature is shuffled across rows, several seeded shuffles);
* exact tree attributions of the forest on every test game,
  and the tables behind importance bars and per-game waterfalls;
* a refit of the forest on its most important features.

Attribution tables are long: one row per (game, feature).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxcast.operators import metrics as M
from boxcast.operators import models as ML
from boxcast.operators import splits as S
from boxcast.operators.parallel import run_parallel
from boxcast.operators.policies import player_features, win_features
from boxcast.operators.preprocess import Preprocessor
from boxcast.operators.treeshap import forest_attributions, load_forest
from boxcast.operators.windows import with_running_number
from boxcast.plans import catalog
from boxcast.plans.deployment import HOME_WIN_BUNDLE, deployed_models
from boxcast.sources.outputs import publish
from boxcast.sources.stages import artifact, stage

WIN_FOREST = ML.forest_classifier("random_forest", trees=400, depth=14, leaf=4, balanced=True)
PLAYER_FOREST = ML.forest_regressor("random_forest", trees=60, depth=10, leaf=10)
PLAYER_TARGETS = ["pts", "reb", "ast"]
# Games in the explained sample.
EXPLAINED_ROWS = 1_000
TOP_IMPORTANCES = 20
REFIT_FEATURES = 50
PERMUTATION_REPEATS = 5
# Lines of a waterfall, the last pooling the remaining features.
WATERFALL_LINES = 15
# Stand-in attributions: base value and the step of the per-position weight cycle.
STAND_IN_BASE = 0.5
STAND_IN_CYCLE = 7


# ---------------------------------------------------------------- generic operators


def top_features(importances: DataFrame, k: int, feature: str = "feature", value: str = "importance") -> DataFrame:
    """The ``k`` largest numeric importances (ties by feature name) with 1-based rank.

    Values that do not parse as numbers, NaN and NULL are ignored. A
    distributed top-k: each partition keeps its own best ``k``.
    """
    v = F.col(value).cast("string").try_cast("double")
    clean = importances.select(F.col(feature).alias("feature"), v.alias("importance")).filter(
        F.col("importance").isNotNull() & ~F.isnan("importance")
    )
    top = clean.orderBy(F.col("importance").desc(), F.col("feature").asc()).limit(k)
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")


def mean_abs_attribution(attributions: DataFrame, k: int = TOP_IMPORTANCES) -> DataFrame:
    """Mean absolute attribution per feature over all rows; the ``k`` largest with rank."""
    agg = attributions.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("mean_abs_attribution"))
    top = top_features(agg, k, "feature", "mean_abs_attribution")
    return top.select("rank", "feature", F.col("importance").alias("mean_abs_attribution"))


def waterfall(attributions: DataFrame, key: str, base_value: Column, lines: int = WATERFALL_LINES) -> DataFrame:
    """Per row: line 0 the base value, then features by |attribution| (ties by name).

    The first ``lines - 1`` features get their own line; when more remain,
    line ``lines`` pools them as 'other'. A row has one group of at most the
    feature count, so the per-row window is bounded.
    """
    w = Window.partitionBy(key).orderBy(F.abs("attribution").desc(), F.col("feature").asc())
    ranked = attributions.withColumn("__n", F.row_number().over(w))
    own = ranked.filter(F.col("__n") < lines).select(key, F.col("__n").cast("int").alias("line"), "feature",
                                                     F.col("attribution").alias("value"))
    rest = ranked.filter(F.col("__n") >= lines).groupBy(key).agg(F.sum("attribution").alias("value")).select(
        key, F.lit(lines).cast("int").alias("line"), F.lit("other").alias("feature"), "value"
    )
    base = attributions.select(key).distinct().select(
        key, F.lit(0).cast("int").alias("line"), F.lit("base").alias("feature"), base_value.cast("double").alias("value")
    )
    return base.unionByName(own).unionByName(rest)


def stand_in_attributions(win_matchups: DataFrame, test_from: str = S.DEFAULT_SPLIT_DATE) -> DataFrame:
    """A fixed, model-free attribution table over test games and the diff_* columns.

    Feature j (1-based, in table order) gets ((j mod 7) + 1) / 100 times its
    value less 0.5 (missing as 0); the base value is 0.5. It exercises the
    attribution reports with values anyone can recompute.
    """
    diffs = [c for c in win_matchups.columns if c.startswith("diff_")]
    test = win_matchups.filter(F.col("date") >= F.lit(test_from).cast("date"))
    cells = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("feature"),
            (F.lit(((j % STAND_IN_CYCLE) + 1) / 100.0) * (F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(0.0)) - STAND_IN_BASE)).alias("attribution"),
        )
        for j, c in enumerate(diffs, start=1)
    ]))
    return test.select("gameid", cells.alias("c")).select("gameid", "c.feature", "c.attribution")


def permutation_importance(
    model: ML.FittedModel, df: DataFrame, label: str, key: str = "gameid", repeats: int = PERMUTATION_REPEATS,
    seed: int = 42,
) -> DataFrame:
    """Mean and population deviation over ``repeats`` of the AUC drop when one feature is shuffled.

    Each repeat is a true permutation of the rows: the row at key position k
    receives the feature values of the row at position k of a seeded-hash
    order. Both positions are global ranks computed per bucket plus bucket
    offsets (no single-partition sort). All (repeat, feature) variants are
    scored in one pass and their AUCs computed by one grouped aggregation.
    Features that no tree splits on can't change a score, so they get 0
    without being scored.
    """
    feats = model.features
    read = [j for j, v in enumerate(model.model_stage().featureImportances.toArray()) if v > 0] or [0]
    rows = model.pre.transform(df.filter(F.col(label).isNotNull()), [key, label]).select(
        key, label, F.array(*[F.col(f"`{c}`") for c in feats]).alias("__x")
    )
    # Every repeat and the base score read these ranked rows, so they are computed once.
    rows = with_running_number(rows, [], "__pos", date_col=key, tiebreak=(), bucket=F.shiftright(F.col(key), 16)).persist()
    # All repeats at once: each row's seeded-hash position within its repeat names the row that
    # takes its values (one ranking pass partitioned by repeat, one join back on position).
    per_repeat = rows.select(key, "__x", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("r"))
    per_repeat = per_repeat.withColumn("__h", F.xxhash64(F.lit(seed) + F.col("r"), F.col(key)))
    ranked = with_running_number(per_repeat, ["r"], "__hpos", date_col="__h", tiebreak=(key,), bucket=F.shiftright(F.col("__h"), 48))
    donors = ranked.select("r", F.col("__hpos").alias("__pos"), F.col("__x").alias("__dx"))
    pairs = rows.select(key, label, "__x", "__pos").join(donors, "__pos")
    # One variant per (repeat, feature), carrying only the donor's value for that feature.
    n = len(feats)
    changed = F.explode(F.transform(F.array(*[F.lit(j) for j in read]), lambda j: F.struct(j.alias("f"), F.get("__dx", j).alias("__v"))))
    exploded = pairs.select(key, label, "r", "__x", changed.alias("__c")).select(key, label, "r", "__x", "__c.*")
    f = F.col("f").cast("int")
    # Swap one element with slices and concatenation (compiled expressions, no per-element lambda).
    swapped = F.concat(F.slice("__x", F.lit(1), f), F.array(F.col("__v")), F.slice("__x", f + 2, F.lit(n) - f - 1))
    perm = exploded.select(key, label, F.col("r").cast("int").alias("r"), f.alias("f"), swapped.alias("__p"))
    stage = model.model_stage()
    scored = stage.transform(perm.withColumn(ML.FEATURES, array_to_vector("__p")))
    probability = vector_to_array(F.col(stage.getProbabilityCol()))[1]
    scored = scored.select("r", "f", label, probability.alias("p"))
    shuffled = M.roc_auc(scored, label, "p", ["r", "f"])
    base_scored = stage.transform(rows.withColumn(ML.FEATURES, array_to_vector("__x")))
    base_auc = M.roc_auc(base_scored.select(label, probability.alias("p")), label, "p").first()["roc_auc"]
    drops = shuffled.select("f", (F.lit(base_auc) - F.col("roc_auc")).alias("drop"))
    names = df.sparkSession.createDataFrame([(j, c) for j, c in enumerate(feats)], "f int, feature string")
    agg = drops.groupBy("f").agg(F.avg("drop").alias("importance_mean"), F.stddev_pop("drop").alias("importance_std"))
    value = lambda name: F.coalesce(name, F.lit(0.0)).alias(name)
    return names.join(agg, "f", "left").select("feature", value("importance_mean"), value("importance_std"))


# ---------------------------------------------------------------- the forest of record


def _date_split(spark: SparkSession, folder: str):
    wm = catalog.win_matchups(spark, folder)
    split = S.date_split(wm)
    return wm, split.filter(F.col("split") == "train").drop("split"), split.filter(F.col("split") == "test").drop("split")


def win_forest(spark: SparkSession, folder: str) -> str:
    """Folder of the balanced 400-tree forest fitted on the date split's training games (fitted once)."""

    def build(path: str) -> None:
        wm, train, _ = _date_split(spark, folder)
        labelled = train.filter(F.col("home_win").isNotNull()).persist()
        ML.fit_model(WIN_FOREST, labelled, win_features(wm), "home_win", drop_constant=True, scale=True).save(path)

    return artifact(spark, folder, "win_forest", build)


def _forest_model_path(path: str, model: ML.FittedModel) -> str:
    stages = model.pipeline.stages
    return f"{path}/model/stages/{len(stages) - 1}_{stages[-1].uid}"


def impurity_importance(spark: SparkSession, folder: str, k: int = TOP_IMPORTANCES) -> DataFrame:
    """The forest's ``k`` most important features by normalised impurity decrease."""
    m = ML.FittedModel.load(spark, win_forest(spark, folder))
    imp = m.model_stage().featureImportances.toArray()
    table = spark.createDataFrame([(c, float(v)) for c, v in zip(m.features, imp)], "feature string, importance double")
    return top_features(table, k)


def explained_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed sample of the forest's test games that explanations describe."""
    _, _, test = _date_split(spark, folder)
    return S.sample_n(test, EXPLAINED_ROWS, 42)


def explained_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Actual label, predicted label and home-win probability of the forest on the explained sample."""
    m = ML.FittedModel.load(spark, win_forest(spark, folder))
    scored = m.score(explained_sample(spark, folder), ["gameid", "home_win"])
    return scored.select(
        "gameid", F.col("home_win").alias("actual_home_win"), F.col("pred").alias("pred_home_win"),
        F.col("prob").alias("pred_home_win_proba"),
    )


def tree_shap(spark: SparkSession, folder: str) -> DataFrame:
    """Exact attributions of the forest's home-win probability: one row per feature of every test game of its date split."""

    def build() -> DataFrame:
        path = win_forest(spark, folder)
        m = ML.FittedModel.load(spark, path)
        _, _, test = _date_split(spark, folder)
        trees = load_forest(spark, _forest_model_path(path, m))
        return forest_attributions(m.pre.transform(test, ["gameid"]), trees, m.features, ["gameid"])

    return stage(spark, folder, "tree_attributions", build)


def tree_shap_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Write the top 20 features by mean absolute tree attribution over all test games."""
    return publish(mean_abs_attribution(tree_shap(spark, folder)), spark, "tree_shap_importance")


def forest_waterfalls(spark: SparkSession, folder: str) -> DataFrame:
    """Waterfall lines of every test game, from the forest's base value to its home-win probability."""
    attributions = tree_shap(spark, folder)
    return waterfall(attributions, "gameid", F.lit(attributions.select("base_value").first()[0]))


def waterfall_of_game(spark: SparkSession, folder: str, gameid: int | None = None) -> DataFrame:
    """Waterfall lines of one explained game (all of them without ``gameid``), each with the value that the forest read.

    A game that isn't among the explained ones gives no rows.
    """
    asked = lambda df: df if gameid is None else df.filter(F.col("gameid") == gameid)
    attributions = tree_shap(spark, folder)
    lines = waterfall(asked(attributions), "gameid", F.lit(attributions.select("base_value").first()[0]))
    pre = ML.FittedModel.load(spark, win_forest(spark, folder)).pre
    _, _, test = _date_split(spark, folder)
    names = F.array(*[F.lit(c) for c in pre.features])
    read = asked(test).select("gameid", F.explode(F.map_from_arrays(names, pre.values())).alias("feature", "feature_value"))
    return lines.join(read, ["gameid", "feature"], "left").select("gameid", "line", "feature", "value", "feature_value")


def player_forests(rows: DataFrame, targets: Sequence[str] = PLAYER_TARGETS, k: int = TOP_IMPORTANCES, forest: ML.ModelSpec = PLAYER_FOREST) -> DataFrame:
    """The ``k`` most important features of one regression forest per target, fitted on all of ``rows`` that have the target."""
    spark, features = rows.sparkSession, player_features(rows)
    rows = rows.select(*targets, *[c for c in features if c not in targets]).persist()
    pre = Preprocessor.fit(rows, features, drop_empty=False, scale=False)
    fitted = run_parallel([lambda t=t: ML.fit_model(forest, rows, features, t, pre=pre) for t in targets])
    rows.unpersist()
    ranked = []
    for target, m in zip(targets, fitted, strict=True):
        by_size = sorted(zip(m.features, m.model_stage().featureImportances.toArray().tolist(), strict=True), key=lambda f: (-f[1], f[0]))
        ranked += [(target, rank, c, share) for rank, (c, share) in enumerate(by_size[:k], start=1)]
    return spark.createDataFrame(ranked, "target string, rank int, feature string, importance double")


def player_forest_importance(spark: SparkSession, folder: str) -> DataFrame:
    """What drives forests that predict points, rebounds and assists, learnt from all games before the split date."""
    rows = catalog.player_dataset(spark, folder)
    return player_forests(rows.filter(F.col("date") < F.lit(S.DEFAULT_SPLIT_DATE).cast("date")))


def shap_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 features by mean absolute stand-in attribution over test games."""
    return mean_abs_attribution(stand_in_attributions(catalog.win_matchups(spark, folder)))


def local_explanation(spark: SparkSession, folder: str) -> DataFrame:
    """Waterfall lines of every test game from the stand-in attributions."""
    attr = stand_in_attributions(catalog.win_matchups(spark, folder))
    return waterfall(attr, "gameid", F.lit(STAND_IN_BASE))


def top_features_job(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    """The 15 largest entries of the attribution importance table, read back as text pairs."""
    imp = shap_importance(spark, folder).select("feature", F.col("mean_abs_attribution").cast("string").alias("importance"))
    return top_features(imp, k)


def top_k_refit(spark: SparkSession, folder: str, k: int = REFIT_FEATURES) -> DataFrame:
    """Refit the forest on its ``k`` most important features and compare test metrics with the full forest."""
    path = win_forest(spark, folder)
    full = ML.FittedModel.load(spark, path)
    imp = full.model_stage().featureImportances.toArray()
    ranked = sorted(zip(full.features, imp), key=lambda t: (-t[1], t[0]))
    keep = [c for c, _ in ranked[:k]]
    keep = [c for c in full.features if c in keep]
    pre = Preprocessor(keep, [], [], {c: full.pre.medians[c] for c in keep if c in full.pre.medians},
                       {c: full.pre.means[c] for c in keep if c in full.pre.means},
                       {c: full.pre.scales[c] for c in keep if c in full.pre.scales})
    _, train, test = _date_split(spark, folder)
    refit = ML.fit_model(WIN_FOREST, train.filter(F.col("home_win").isNotNull()), keep, "home_win", pre=pre)
    test = test.filter(F.col("home_win").isNotNull())
    long = None
    for name, m in (("all_features", full), (f"top_{k}", refit)):
        part = m.score(test, ["gameid", "home_win"]).withColumn("model_name", F.lit(name)).withColumn(
            "n_features", F.lit(len(m.features))
        )
        long = part if long is None else long.unionByName(part)
    met = M.classification_metrics(long, "home_win", "prob", "pred", ["model_name", "n_features"])
    return met.select("model_name", F.col("n_features").cast("int"), "accuracy", "f1", "roc_auc", "brier")


def permutation_importance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Test-AUC drop per feature of the deployed home-win model, five seeded shuffles."""
    model = ML.FittedModel.load(spark, f"{deployed_models(spark, folder)}/{HOME_WIN_BUNDLE}")
    _, _, test = _date_split(spark, folder)
    return permutation_importance(model, test, "home_win")
