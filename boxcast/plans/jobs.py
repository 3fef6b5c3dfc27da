"""Runnable jobs: each takes (spark, folder of raw tables) and returns a DataFrame.

Jobs that publish a table (master tables, serving extracts) write it under
the output root (:mod:`boxcast.sources.outputs`), replacing earlier output,
and return the written table.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxcast.operators import splits as S
from boxcast.operators.correlation import correlated_drops
from boxcast.operators.policies import history_features, prune_candidates, report_features, score_column_status, win_feature_status
from boxcast.operators.preprocess import Preprocessor, balanced_weights, empty_features, long_values, missing_values
from boxcast.plans import catalog, features, matchups, serving
from boxcast.sources.outputs import publish

# ---------------------------------------------------------------- ingest


def team_master(spark: SparkSession, folder: str) -> DataFrame:
    """Clean raw team box scores and write the team-game master table."""
    return publish(catalog.team_master(spark, folder), spark, "team_master")


def player_master(spark: SparkSession, folder: str) -> DataFrame:
    """Clean raw player box scores, attach bio fields by name, write the player-game master."""
    return publish(catalog.new_player_master(spark, folder), spark, "player_master")


# ---------------------------------------------------------------- features


def history_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Each team-game row with the mean of every earlier game's statistics for that team."""
    return features.history_means(catalog.team_master(spark, folder))


def extended_team_features(spark: SparkSession, folder: str) -> DataFrame:
    """Team features with 10-game windows, plus-minus, shooting and opponent efficiencies."""
    return catalog.extended_team_features(spark, folder, once=True)


def win_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Write the table all home-win models use: one row of pre-game features per game."""
    return publish(catalog.win_matchups(spark, folder, once=True), spark, "win_matchups")


def score_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Write pre-game form, matchup interactions and the four score targets of every game."""
    return publish(catalog.score_matchups(spark, folder, once=True), spark, "score_matchups")


def score_diff_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Write pre-game features and differences of every game with both scores as targets."""
    return publish(catalog.score_diff_matchups(spark, folder, once=True), spark, "score_diff_matchups")


def player_features(spark: SparkSession, folder: str) -> DataFrame:
    """Lagged 3, 5 and 10-game form for points, rebounds, assists and minutes per player-game row."""
    pf = catalog.player_features(spark, folder)
    return pf.select("gameid", "playerid", "date", *[c for c in pf.columns if "_roll_" in c])


def player_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Player-game modelling rows; also written as the player stats dataset."""
    return publish(catalog.new_player_dataset(spark, folder), spark, "player_stats_dataset")


def unmatched_games(spark: SparkSession, folder: str) -> DataFrame:
    """Games the win models never see, with the reason."""
    return matchups.unmatched_games(catalog.team_master(spark, folder), catalog.games(spark, folder))


# ---------------------------------------------------------------- serving lookups


def search_players(spark: SparkSession, folder: str) -> DataFrame:
    return serving.search_players(catalog.player_lookups(spark, folder), catalog.player_master(spark, folder))


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return serving.latest_snapshot(catalog.player_lookups(spark, folder), catalog.player_dataset(spark, folder))


def latest_matchup(spark: SparkSession, folder: str) -> DataFrame:
    return serving.latest_matchup(catalog.matchup_requests(spark, folder), catalog.games(spark, folder))


def heuristic_win_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return serving.heuristic_win_forecast(catalog.matchup_requests(spark, folder), catalog.games(spark, folder))


def player_labels(spark: SparkSession, folder: str) -> DataFrame:
    return serving.player_labels(catalog.player_dataset(spark, folder, once=True))


def game_label(spark: SparkSession, folder: str) -> DataFrame:
    return serving.game_labels(catalog.games(spark, folder))


def recent_history(spark: SparkSession, folder: str) -> DataFrame:
    return serving.recent_history(catalog.player_dataset(spark, folder, once=True))


def team_directory(spark: SparkSession, folder: str) -> DataFrame:
    return serving.team_directory(catalog.games(spark, folder))


def win_serving_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Write the recent-games extract the forecast page loads."""
    return publish(serving.win_serving_extract(catalog.win_matchups(spark, folder)), spark, "win_serving_extract")


def player_serving_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Write the recent player rows the projection page loads."""
    return publish(serving.player_serving_extract(catalog.player_dataset(spark, folder)), spark, "player_serving_extract")


def most_recent_n(spark: SparkSession, folder: str, n: int = 200_000) -> DataFrame:
    return serving.most_recent_n(catalog.player_dataset(spark, folder), n).select("gameid", "playerid", "date")


# ---------------------------------------------------------------- splits


def date_split(spark: SparkSession, folder: str, split_date: str = S.DEFAULT_SPLIT_DATE) -> DataFrame:
    return S.date_split(catalog.games(spark, folder), split_date).select("gameid", "date", "split")


def fraction_split(spark: SparkSession, folder: str, test_size: float = 0.2) -> DataFrame:
    return S.fraction_split(catalog.games(spark, folder), test_size).select("gameid", "date", "split")


def season_holdout(spark: SparkSession, folder: str, test_season: int = 2021) -> DataFrame:
    return S.season_holdout(catalog.games(spark, folder), test_season).select("gameid", "season", "split")


def walk_forward_folds(spark: SparkSession, folder: str) -> DataFrame:
    folds = S.walk_forward_folds(catalog.games(spark, folder))
    return folds.select(F.col("test_season").cast("int"), "gameid", "role")


def sample_n(spark: SparkSession, folder: str, n: int = 1_000, seed: int = 42) -> DataFrame:
    """``n`` of the games that the date split tests on."""
    test = S.date_split(catalog.games(spark, folder)).filter(F.col("split") == "test")
    return S.sample_n(test.select("gameid"), n, seed)


# ---------------------------------------------------------------- summaries


def target_summary(spark: SparkSession, folder: str, targets=("pts", "reb", "ast")) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of each target.

    The targets are unpivoted so one aggregation pass serves all of them;
    exact percentiles keep one counter per distinct value (points, rebounds
    and assists have few), merged across partitions.
    """
    pdset = catalog.player_dataset(spark, folder, once=True)
    long = pdset.select(*targets).unpivot([], list(targets), "target", "v").filter(F.col("v").isNotNull())
    v = F.col("v").cast("double")
    return long.groupBy("target").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.percentile(v, 0.25).alias("p25"),
        F.percentile(v, 0.5).alias("p50"),
        F.percentile(v, 0.75).alias("p75"),
        F.max(v).alias("max"),
    )


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    wm = catalog.games(spark, folder).filter(F.col("home_win").isNotNull())
    counts = wm.groupBy("home_win").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.withColumn("share", F.col("rows") / total)


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    wm = catalog.win_matchups(spark, folder)
    return wm.agg(F.count(F.lit(1)).alias("rows"), F.sum(missing_values(history_features(wm))).alias("missing_cells"))


# ---------------------------------------------------------------- preprocessing


def _split_win(spark, folder):
    """The date-split matchups; not persisted, as fitting keeps the training values itself."""
    wm = catalog.win_matchups(spark, folder)
    return S.date_split(wm), history_features(wm)


def drop_empty_features(spark: SparkSession, folder: str) -> DataFrame:
    df, feats = _split_win(spark, folder)
    empty = empty_features(df.filter(F.col("split") == "train"), feats)
    return spark.createDataFrame([(c,) for c in empty], "feature string")


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    df, feats = _split_win(spark, folder)
    pre = Preprocessor.fit(df.filter(F.col("split") == "train"), feats, scale=False)
    return long_values(pre.transform(df, ["gameid"]), ["gameid"], pre.features, "value")


def drop_constant_features(spark: SparkSession, folder: str) -> DataFrame:
    df, feats = _split_win(spark, folder)
    pre = Preprocessor.fit(df.filter(F.col("split") == "train"), feats, drop_constant=True, scale=False)
    return spark.createDataFrame([(c,) for c in pre.dropped_constant], "feature string")


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    df, feats = _split_win(spark, folder)
    pre = Preprocessor.fit(df.filter(F.col("split") == "train"), feats, scale=True)
    return long_values(pre.transform(df, ["gameid"]), ["gameid"], pre.features, "scaled")


def prune_correlated(spark: SparkSession, folder: str) -> DataFrame:
    wm = catalog.win_matchups(spark, folder)
    train = S.fraction_split(wm).filter(F.col("split") == "train")
    drops = correlated_drops(train, prune_candidates(wm))
    return spark.createDataFrame([(c,) for c in drops], "feature string")


def fitted_preprocessing(spark: SparkSession, folder: str) -> DataFrame:
    df, feats = _split_win(spark, folder)
    pre = Preprocessor.fit(df.filter(F.col("split") == "train"), feats, drop_constant=True, scale=True)
    test = pre.transform(df.filter(F.col("split") == "test"), ["gameid"])
    return long_values(test, ["gameid"], pre.features, "value")


def balanced_weights_job(spark: SparkSession, folder: str) -> DataFrame:
    train = S.date_split(catalog.games(spark, folder)).filter(F.col("split") == "train")
    return balanced_weights(train.select("gameid", "home_win")).select("gameid", "home_win", "weight")


def win_feature_audit(spark: SparkSession, folder: str) -> DataFrame:
    wm = catalog.win_matchups(spark, folder)
    return spark.createDataFrame(win_feature_status(wm), "column string, status string")


def score_leakage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every score table column; warns of those that look like statistics of the played game."""
    audited = score_column_status(catalog.score_matchups(spark, folder).columns)
    suspicious = [c for c, status in audited if status == "suspicious"]
    if suspicious:
        warnings.warn(f"score table columns that may give away the result: {', '.join(suspicious)}", stacklevel=2)
    return spark.createDataFrame(audited, "column string, status string")


def win_report_features(spark: SparkSession, folder: str) -> DataFrame:
    """The win report's input: every numeric matchup column but the results, gaps filled with zero."""
    games = catalog.win_matchups(spark, folder)
    return games.select(*[F.col(f"`{c}`") for c in report_features(games)]).fillna(0)
