"""Model experiments: split, choose features, preprocess, fit, score and evaluate.

Every fit is an MLlib job over the whole training split; only fitted
statistics and model parameters reach the driver. Independent fits (models,
targets, folds) are submitted from a small thread pool so their Spark jobs
share the cluster instead of queueing one after another. Predictions and
results are written under the output root and metrics are computed from the
written predictions, so a result always matches the table a reader finds.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxcast.operators import metrics as M
from boxcast.operators import models as ML
from boxcast.operators import splits as S
from boxcast.operators.correlation import correlated_drops
from boxcast.operators.parallel import run_parallel
from boxcast.operators.policies import (
    generic_features,
    history_features,
    player_features,
    prune_candidates,
    score_features,
    win_features,
)
from boxcast.operators.preprocess import Preprocessor, empty_features
from boxcast.plans import catalog
from boxcast.plans.evaluation import prediction_details
from boxcast.plans.serving import most_recent_n
from boxcast.sources.stages import artifact

# Home-win benchmark models, in the order results list them.
WIN_BENCHMARK_MODELS = [
    ML.logistic("logistic_regression", C=1.0, max_iter=5000, balanced=True),
    ML.forest_classifier("random_forest", trees=250, depth=10, leaf=5, balanced=True),
    ML.boosted_classifier("gradient_boosting", trees=150, rate=0.05, depth=2),
]
SCORE_BENCHMARK_MODELS = [ML.ridge("ridge", alpha=10.0), ML.boosted_regressor("gradient_boosting", 100, 0.05, 2)]
SCORE_TARGETS = ["home_pts", "away_pts", "point_spread", "total_points"]
PLAYER_TARGETS = ["pts", "reb", "ast"]
# Rows player training keeps, most recent first.
PLAYER_RECENT_ROWS = 200_000
# Training rows the player forest sees.
PLAYER_FOREST_SAMPLE = 100_000


def _train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return df.filter(F.col("split") == "train").drop("split"), df.filter(F.col("split") == "test").drop("split")


def _join_scores(base: DataFrame, scored: list[DataFrame], keys: list[str]) -> DataFrame:
    out = base
    for s in scored:
        out = out.join(s, keys, "left")
    return out


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _experiment_row(spark: SparkSession, cols: dict, schema: str) -> DataFrame:
    return spark.createDataFrame([tuple(cols.values())], schema)


# ---------------------------------------------------------------- home win benchmark


def win_benchmark_artifacts(spark: SparkSession, folder: str) -> str:
    """Fit the benchmark classifiers once and write models, predictions, results and the best model."""

    def build(path: str) -> None:
        wm = catalog.win_matchups(spark, folder)
        train, test = _train_test(S.fraction_split(wm).persist())
        drops = set(correlated_drops(train, prune_candidates(wm)))
        feats = [c for c in win_features(wm) if c not in drops]
        labelled = train.filter(F.col("home_win").isNotNull()).persist()
        pre = Preprocessor.fit(labelled, feats, drop_constant=True, scale=True)
        fitted = run_parallel([lambda s=s: ML.fit_model(s, labelled, feats, "home_win", pre=pre) for s in WIN_BENCHMARK_MODELS])
        for m in fitted:
            m.save(f"{path}/models/{m.name}")
        scored = [
            m.score(test, ["gameid"]).select(
                "gameid", F.col("pred").alias(f"{m.name}_pred"), F.col("prob").alias(f"{m.name}_prob")
            )
            for m in fitted
        ]
        preds = _join_scores(test.select("gameid", "date", "season", "home_win"), scored, ["gameid"])
        preds = _write(preds, f"{path}/predictions")
        results = win_results_from_predictions(preds, [m.name for m in fitted])
        results = _write(results, f"{path}/results")
        best = best_by(results, "f1", [m.name for m in fitted], highest=True)
        best.write.mode("overwrite").parquet(f"{path}/best")

    return artifact(spark, folder, "win_benchmark", build)


def long_win_predictions(preds: DataFrame, models: Sequence[str]) -> DataFrame:
    """(model_name, gameid, y, p, pred) rows from a wide prediction table, labelled rows only."""
    rows = F.explode(
        F.array(*[
            F.struct(F.lit(m).alias("model_name"), F.col(f"{m}_prob").alias("p"), F.col(f"{m}_pred").alias("pred"))
            for m in models
        ])
    )
    return (
        preds.filter(F.col("home_win").isNotNull())
        .select("gameid", F.col("home_win").alias("y"), rows.alias("r"))
        .select("r.model_name", "gameid", "y", "r.p", "r.pred")
    )


def win_results_from_predictions(preds: DataFrame, models: Sequence[str]) -> DataFrame:
    met = M.classification_metrics(long_win_predictions(preds, models), "y", "p", "pred", ["model_name"])
    return met.select("model_name", "accuracy", "precision", "recall", "f1", "roc_auc")


def best_by(results: DataFrame, metric: str, order: Sequence[str], highest: bool = True, group: Sequence[str] = ()) -> DataFrame:
    """The best model per group by ``metric``; a tie goes to the model earlier in ``order``."""
    pos = F.array_position(F.array(*[F.lit(m) for m in order]), F.col("model_name"))
    v = F.col(metric)
    key = F.struct((v if highest else -v).alias("v"), (-pos).alias("p"), F.col("model_name").alias("m"), v.alias("value"))
    best = results.filter(v.isNotNull()).groupBy(*group).agg(F.max(key).alias("__b"))
    return best.select(*group, F.col("__b.m").alias("model_name"), F.col("__b.value").alias("value"))


def win_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic, forest and boosted home-win classifiers on the 80/20 time split: one result row each."""
    return spark.read.parquet(f"{win_benchmark_artifacts(spark, folder)}/results")


def model_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-bin calibration per benchmark classifier, plus a bin-NULL row with rows and Brier score."""
    path = win_benchmark_artifacts(spark, folder)
    preds = spark.read.parquet(f"{path}/predictions")
    long = long_win_predictions(preds, [s.name for s in WIN_BENCHMARK_MODELS])
    bins = M.calibration_table(long, "y", "p", ["model_name"])
    brier = long.groupBy("model_name").agg(
        F.lit(None).cast("int").alias("bin"), F.count(F.lit(1)).alias("rows"), F.lit(None).cast("double").alias("mean_predicted"),
        F.avg(F.pow(F.col("p") - F.col("y"), 2)).alias("observed_rate"),
    )
    return bins.select("model_name", "bin", "rows", "mean_predicted", "observed_rate").unionByName(brier)


# ---------------------------------------------------------------- score benchmark


def score_benchmark_artifacts(spark: SparkSession, folder: str) -> str:
    def build(path: str) -> None:
        sm = catalog.score_matchups(spark, folder)
        train, test = _train_test(S.fraction_split(sm).persist())
        feats = score_features(sm)
        drops = set(correlated_drops(train, feats))
        feats = [c for c in feats if c not in drops]
        pre = Preprocessor.fit(train, feats, drop_constant=True, scale=True)
        pairs = [(t, s) for t in SCORE_TARGETS for s in SCORE_BENCHMARK_MODELS]
        fitted = run_parallel([lambda t=t, s=s: ML.fit_model(s, train, feats, t, pre=pre) for t, s in pairs])
        for m in fitted:
            m.save(f"{path}/models/{m.label}/{m.name}")
        long = None
        for m in fitted:
            part = m.score(test, ["gameid", "date", m.label]).select(
                F.lit(m.name).alias("model_name"), F.lit(m.label).alias("target"), "gameid", "date",
                F.col(m.label).cast("double").alias("actual"), F.col("pred").alias("predicted"),
            )
            long = part if long is None else long.unionByName(part)
        long = _write(long, f"{path}/predictions")
        results = M.regression_metrics(long, "actual", "predicted", (5, 10, 15), ["model_name", "target"])
        results = _write(results.drop("rows"), f"{path}/results")
        order = [s.name for s in SCORE_BENCHMARK_MODELS]
        best = {r["target"]: r["model_name"] for r in best_by(results, "mae", order, highest=False, group=["target"]).collect()}
        home = long.filter((F.col("target") == "home_pts") & (F.col("model_name") == best["home_pts"]))
        away = long.filter((F.col("target") == "away_pts") & (F.col("model_name") == best["away_pts"]))
        pred = home.select("gameid", "date", F.col("actual").alias("home_pts"), F.col("predicted").alias("pred_home_pts")).join(
            away.select("gameid", F.col("actual").alias("away_pts"), F.col("predicted").alias("pred_away_pts")), "gameid", "inner"
        )
        _write(prediction_details(pred), f"{path}/details")

    return artifact(spark, folder, "score_benchmark", build)


def score_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge and boosted regressors for home, away, spread and total points: one row per (model, target)."""
    res = spark.read.parquet(f"{score_benchmark_artifacts(spark, folder)}/results")
    return res.select("model_name", "target", "mae", "rmse", "r2", "within_5", "within_10", "within_15")


def metric_pivot(spark: SparkSession, folder: str, metric: str = "mae") -> DataFrame:
    """Target by model table of the mean of ``metric`` over score benchmark results."""
    res = score_benchmark(spark, folder)
    order = [s.name for s in SCORE_BENCHMARK_MODELS]
    return res.groupBy("target").pivot("model_name", order).agg(F.avg(metric))


def best_model(spark: SparkSession, folder: str) -> DataFrame:
    """Winning model per (target, metric): highest f1, accuracy and AUC for home wins, lowest MAE per score target."""
    win = win_benchmark(spark, folder)
    order = [s.name for s in WIN_BENCHMARK_MODELS]
    parts = [
        best_by(win, m, order, highest=True).select(F.lit("home_win").alias("target"), F.lit(m).alias("metric"), "model_name", "value")
        for m in ("f1", "accuracy", "roc_auc")
    ]
    score = score_benchmark(spark, folder)
    reg = best_by(score, "mae", [s.name for s in SCORE_BENCHMARK_MODELS], highest=False, group=["target"])
    parts.append(reg.select("target", F.lit("mae").alias("metric"), "model_name", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- player benchmark


def player_benchmark_artifacts(spark: SparkSession, folder: str) -> str:
    def build(path: str) -> None:
        pdset = catalog.player_dataset(spark, folder)
        recent = most_recent_n(pdset, PLAYER_RECENT_ROWS)
        train, test = _train_test(S.fraction_split(recent, tiebreak=("gameid", "playerid")).persist())
        feats = player_features(pdset)
        pre = Preprocessor.fit(train, feats, scale=True)
        spec = ML.ridge("ridge", alpha=1.0)
        fitted = run_parallel([lambda t=t: ML.fit_model(spec, train, feats, t, pre=pre) for t in PLAYER_TARGETS])
        for m in fitted:
            m.save(f"{path}/models/{m.label}")
        # Namesakes repeat (gameid, playerid), so each test row gets a number of its own.
        keys = ["test_row"]
        test = _write(test.withColumn("test_row", F.monotonically_increasing_id()), f"{path}/test")
        scored = [m.score(test, keys).select(*keys, F.col("pred").alias(f"pred_{m.label}")) for m in fitted]
        base = test.select("test_row", "gameid", "playerid", "date", "player", "team", *PLAYER_TARGETS)
        preds = _write(_join_scores(base, scored, keys).drop("test_row"), f"{path}/predictions")
        long = preds.select(
            F.explode(F.array(*[
                F.struct(F.lit(t).alias("target"), F.col(t).cast("double").alias("a"), F.col(f"pred_{t}").alias("p"))
                for t in PLAYER_TARGETS
            ])).alias("r")
        ).select("r.*")
        res = M.regression_metrics(long, "a", "p", (2, 5), ["target"])
        _write(res.select(F.lit("ridge").alias("model"), "target", "mae", "rmse", "r2", "within_2", "within_5"), f"{path}/results")

    return artifact(spark, folder, "player_benchmark", build)


def player_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge models for player points, rebounds and assists on the most recent rows."""
    return spark.read.parquet(f"{player_benchmark_artifacts(spark, folder)}/results")


# ---------------------------------------------------------------- generic experiments


def classification_experiment(
    spark: SparkSession,
    df: DataFrame,
    target: str,
    spec: ML.ModelSpec,
    drop_cols: Sequence[str] = ("gameid", "season"),
    split_date: str = S.DEFAULT_SPLIT_DATE,
    scale: bool = False,
    remove_win_names: bool = True,
    save_path: str | None = None,
) -> DataFrame:
    """Date split, all-null drop, median fill (optional scaling), fit, evaluate: one result row."""
    feats = [c for c in generic_features(df, list(drop_cols) + [target], remove_win_names) if c != target]
    train, test = _train_test(S.date_split(df, split_date))
    train = train.filter(F.col(target).isNotNull()).persist()
    empty = empty_features(train, feats)
    m = ML.fit_model(spec, train, feats, target, drop_empty=True, scale=scale)
    if save_path:
        m.save(save_path)
    scored = m.score(test.filter(F.col(target).isNotNull()), [target])
    met = M.classification_metrics(scored, target, "prob", "pred").first()
    row = {
        "model_name": spec.name, "task": "classification", "target": target, "split_date": split_date,
        "train_rows": m.meta["train_rows"], "test_rows": met["rows"], "n_features": len(m.features),
        "dropped_all_nan_cols": empty, "accuracy": met["accuracy"], "f1": met["f1"], "roc_auc": met["roc_auc"],
        "log_loss": met["log_loss"], "tn": met["tn"], "fp": met["fp"], "fn": met["fn"], "tp": met["tp"],
    }
    schema = (
        "model_name string, task string, target string, split_date string, train_rows long, test_rows long, "
        "n_features int, dropped_all_nan_cols array<string>, accuracy double, f1 double, roc_auc double, "
        "log_loss double, tn long, fp long, fn long, tp long"
    )
    return _experiment_row(spark, row, schema)


def regression_experiment(
    spark: SparkSession,
    df: DataFrame,
    target: str,
    spec: ML.ModelSpec,
    all_targets: Sequence[str],
    drop_cols: Sequence[str] = ("gameid", "season"),
    split_date: str = S.DEFAULT_SPLIT_DATE,
    scale: bool = False,
    save_path: str | None = None,
) -> DataFrame:
    """As :func:`classification_experiment` for a regressor; every target is excluded from the features."""
    feats = generic_features(df, list(drop_cols) + list(all_targets) + [target], drop_win_names=False)
    train, test = _train_test(S.date_split(df, split_date))
    train = train.filter(F.col(target).isNotNull()).persist()
    empty = empty_features(train, feats)
    m = ML.fit_model(spec, train, feats, target, drop_empty=True, scale=scale)
    if save_path:
        m.save(save_path)
    scored = m.score(test, [target])
    met = M.regression_metrics(scored, target, "pred", ()).first()
    row = {
        "model_name": spec.name, "task": "regression", "target": target, "split_date": split_date,
        "train_rows": m.meta["train_rows"], "test_rows": met["rows"], "n_features": len(m.features),
        "dropped_all_nan_cols": empty, "mae": met["mae"], "rmse": met["rmse"], "r2": met["r2"],
    }
    schema = (
        "model_name string, task string, target string, split_date string, train_rows long, test_rows long, "
        "n_features int, dropped_all_nan_cols array<string>, mae double, rmse double, r2 double"
    )
    return _experiment_row(spark, row, schema)


def classification_experiment_job(spark: SparkSession, folder: str) -> DataFrame:
    """A logistic home-win model through the generic classification experiment."""
    wm = catalog.win_matchups(spark, folder)
    return classification_experiment(spark, wm, "home_win", ML.logistic("logistic_regression", C=1.0, max_iter=1000))


def regression_experiment_job(spark: SparkSession, folder: str) -> DataFrame:
    """A ridge home-points model through the generic regression experiment."""
    sd = catalog.score_diff_matchups(spark, folder)
    return regression_experiment(spark, sd, "home_pts", ML.ridge("ridge", alpha=1.0), ["home_pts", "away_pts"])


def multi_target_experiment(spark: SparkSession, folder: str, split_date: str = S.DEFAULT_SPLIT_DATE) -> DataFrame:
    """Every model for every target, each fitted independently on one date split."""
    score_models = [
        ML.ridge("ridge", alpha=1.0),
        ML.forest_regressor("random_forest", trees=300, depth=12),
        ML.boosted_regressor("gradient_boosting", trees=100, rate=0.1, depth=3),
    ]
    player_models = [
        ML.ridge("ridge", alpha=1.0),
        ML.elastic_net("elastic_net", alpha=0.1, l1_ratio=0.5),
        ML.forest_regressor("random_forest", trees=60, depth=10, leaf=10),
    ]
    sd = catalog.score_diff_matchups(spark, folder)
    pdset = catalog.player_dataset(spark, folder)
    runs = [
        ("scores", sd, [c for c in history_features(sd) if c not in ("home_pts", "away_pts")], ["home_pts", "away_pts"],
         score_models, ["gameid"]),
        ("player_stats", pdset, player_features(pdset), PLAYER_TARGETS, player_models, ["gameid", "playerid"]),
    ]
    jobs = []
    for task, df, feats, targets, models, keys in runs:
        train, test = _train_test(S.date_split(df, split_date))
        train = train.persist()
        for t in targets:
            labelled = train.filter(F.col(t).isNotNull()).persist()
            pre = Preprocessor.fit(labelled, feats, scale=True)
            for spec in models:
                rows = labelled
                if task == "player_stats" and spec.name == "random_forest":
                    rows = S.sample_n(labelled, PLAYER_FOREST_SAMPLE, key=keys)
                jobs.append(lambda task=task, t=t, spec=spec, rows=rows, pre=pre, test=test, feats=feats: (
                    task, t, spec.name, ML.fit_model(spec, rows, feats, t, pre=pre), test))
    fitted = run_parallel(jobs)
    out = []
    for task, t, name, m, test in fitted:
        met = M.regression_metrics(m.score(test, [t]), t, "pred", ()).first()
        out.append((task, t, name, m.meta["train_rows"], met["rows"], len(m.features), met["mae"], met["rmse"], met["r2"]))
    schema = ("task string, target string, model_name string, train_rows long, test_rows long, n_features int, "
              "mae double, rmse double, r2 double")
    return spark.createDataFrame(out, schema)


# ---------------------------------------------------------------- walk-forward and comparisons


def walk_forward_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Home-win forecasts of every labelled game in each test season, by a logistic model refitted on all earlier seasons.

    Columns test_season, gameid, home_win, pred and prob. Models and forecasts
    are written once; the reports below read them.
    """

    def build(path: str) -> None:
        wm = catalog.win_matchups(spark, folder)
        feats = history_features(wm)
        games = wm.filter(F.col("season").isNotNull()).select("gameid", "season", "home_win", *feats).persist()
        spec = ML.logistic("logistic_regression", C=1.0, max_iter=2000)

        def one(season: int) -> DataFrame:
            labelled = games.filter(F.col("home_win").isNotNull())
            m = ML.fit_model(spec, labelled.filter(F.col("season") < season), feats, "home_win", drop_empty=True, scale=True)
            m.save(f"{path}/models/{season}")
            scored = m.score(labelled.filter(F.col("season") == season), ["gameid", "home_win"])
            return scored.select(F.lit(season).cast("int").alias("test_season"), "gameid", "home_win", "pred", "prob")

        scored = run_parallel([lambda s=s: one(s) for s in S.walk_forward_seasons(games)])
        reduce(DataFrame.unionByName, scored).write.parquet(f"{path}/predictions")
        games.unpersist()

    return spark.read.parquet(f"{artifact(spark, folder, 'walk_forward', build)}/predictions")


def walk_forward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics of the refitted logistic model per walk-forward season, and their means."""
    names = ["accuracy", "f1", "roc_auc", "log_loss"]
    per = M.classification_metrics(walk_forward_predictions(spark, folder), "home_win", "prob", "pred", ["test_season"]).select("test_season", *names)
    return per.unionByName(per.agg(F.lit(None).cast("int").alias("test_season"), *[F.avg(c).alias(c) for c in names]))


def walk_forward_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """How well the refitted model's probabilities match what happened, per walk-forward season in ten bins."""
    table = M.calibration_table(walk_forward_predictions(spark, folder), "home_win", "prob", ["test_season"])
    return table.select("test_season", "bin", "rows", "mean_predicted", "observed_rate")


def corrected_forecasts(forecasts: DataFrame) -> DataFrame:
    """Each season's home-win probabilities, corrected by how those of all earlier seasons turned out.

    ``forecasts`` has test_season, gameid, home_win and prob; rows without a
    label don't count. The correction is isotonic: the function that never
    falls as the probability rises and fits the earlier results best, linear
    between known probabilities and level outside them. The first season has
    nothing to learn from and gives no rows.
    """
    games = forecasts.filter(F.col("home_win").isNotNull()).withColumn("home_win", F.col("home_win").cast("double"))
    seasons = sorted(r[0] for r in games.select("test_season").distinct().collect())
    learner = IsotonicRegression(featuresCol="prob", labelCol="home_win", predictionCol="corrected")

    def one(season: int) -> DataFrame:
        return learner.fit(games.filter(F.col("test_season") < season)).transform(games.filter(F.col("test_season") == season))

    corrected = run_parallel([lambda s=s: one(s) for s in seasons[1:]])
    corrected = reduce(DataFrame.unionByName, corrected) if corrected else games.withColumn("corrected", F.col("prob")).limit(0)
    return corrected.select(
        "gameid", "test_season", F.col("home_win").cast("int").alias("home_win"), F.col("prob").alias("raw_probability"),
        F.col("corrected").alias("calibrated_probability"),
    )


def calibrated_win_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Walk-forward home-win probabilities, so corrected that games forecast at 70 % are won about that often."""
    return corrected_forecasts(walk_forward_predictions(spark, folder))


def win_model_comparison(spark: SparkSession, folder: str, split_date: str = S.DEFAULT_SPLIT_DATE) -> DataFrame:
    """Logistic, forest and boosted home-win models on a date split: accuracy, F1 and Brier score."""
    specs = [
        ML.logistic("logistic_regression", C=1.0, max_iter=5000, balanced=True),
        ML.forest_classifier("random_forest", trees=400, depth=14, leaf=4, balanced=True),
        ML.boosted_classifier("gradient_boosting", trees=100, rate=0.1, depth=3),
    ]
    wm = catalog.win_matchups(spark, folder)
    train, test = _train_test(S.date_split(wm, split_date))
    train = train.filter(F.col("home_win").isNotNull()).persist()
    feats = history_features(wm)
    pre = Preprocessor.fit(train, feats, scale=False)
    fitted = run_parallel([lambda s=s: ML.fit_model(s, train, feats, "home_win", pre=pre) for s in specs])
    test = test.filter(F.col("home_win").isNotNull())
    long = None
    for m in fitted:
        part = m.score(test, ["gameid", "home_win"]).withColumn("model_name", F.lit(m.name))
        long = part if long is None else long.unionByName(part)
    met = M.classification_metrics(long, "home_win", "prob", "pred", ["model_name"])
    return met.select("model_name", "accuracy", "f1", "brier")
