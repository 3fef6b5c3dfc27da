"""The standard tables of the project, built from a folder of raw tables.

Every function takes the session and the folder that holds ``team_box``,
``player_box``, ``player_bio``, ``matchup_requests`` and ``player_lookups``
(one Parquet dataset each). Derived tables are materialized stage tables
(see :mod:`boxcast.sources.stages`), so jobs that share them build them once.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxcast.functions.labels import HEURISTIC_TERMS
from boxcast.plans import features, masters, matchups, players
from boxcast.sources.stages import stage
from boxcast.sources.tables import load

# Columns of the ``games`` table.
GAME_COLUMNS = [
    *matchups.MATCHUP_IDS, "home_team", "away_team", "home_win", "home_pts", "away_pts",
    "home_pts_roll_mean_5", "away_pts_roll_mean_5", "diff_net_rating_roll_mean_5", *HEURISTIC_TERMS,
]


def team_master(spark: SparkSession, folder: str) -> DataFrame:
    return stage(spark, folder, "team_master", lambda: masters.team_master(load(spark, folder, "team_box")))


def new_player_master(spark: SparkSession, folder: str, columns: Sequence[str] = masters.PLAYER_MASTER_COLUMNS) -> DataFrame:
    """The player master, or some of its columns, as a plan that isn't written, for jobs that read it once."""
    return masters.player_master(load(spark, folder, "player_box"), load(spark, folder, "player_bio"), columns=columns)


def player_master(spark: SparkSession, folder: str) -> DataFrame:
    return stage(spark, folder, "player_master", lambda: new_player_master(spark, folder))


def _team_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.add_form(stage(spark, folder, "game_figures", lambda: features.game_figures(team_master(spark, folder))))


def team_features(spark: SparkSession, folder: str) -> DataFrame:
    return stage(spark, folder, "team_features", lambda: _team_features(spark, folder))


def _extended_team_features(spark: SparkSession, folder: str) -> DataFrame:
    """Form reads its input more than once; written before, the short rows are computed and shuffled once."""
    figures = stage(spark, folder, "extended_game_figures", lambda: features.extended_game_figures(team_master(spark, folder)))
    return features.add_extended_form(figures)


def extended_team_features(spark: SparkSession, folder: str, once: bool = False) -> DataFrame:
    return stage(spark, folder, "extended_team_features", lambda: _extended_team_features(spark, folder), once)


def _paired_history(spark: SparkSession, folder: str) -> DataFrame:
    return matchups.paired_history(_extended_team_features(spark, folder))


def paired_history(spark: SparkSession, folder: str, once: bool = False) -> DataFrame:
    """Both sides' results and history per game; the differences in the tables made from it cost more to store than to compute."""
    return stage(spark, folder, "paired_history", lambda: _paired_history(spark, folder), once)


def win_matchups(spark: SparkSession, folder: str, once: bool = False) -> DataFrame:
    return matchups.win_table(paired_history(spark, folder, once))


def games(spark: SparkSession, folder: str) -> DataFrame:
    """Every game of the matchup tables: ids, results, and the few features that lookups and plain forecasts read.

    Spark computes no other columns for it, so jobs that need only these don't wait for hundreds.
    """

    def build() -> DataFrame:
        every = matchups.add_side_differences(_paired_history(spark, folder), {"home_win", "home_pts"})
        return every.withColumn("home_win", F.col("home_win").cast("int")).select(*GAME_COLUMNS)

    return stage(spark, folder, "games", build)


def score_matchups(spark: SparkSession, folder: str, once: bool = False) -> DataFrame:
    return stage(spark, folder, "score_matchups", lambda: matchups.score_matchups(_team_features(spark, folder)), once)


def score_diff_matchups(spark: SparkSession, folder: str, once: bool = False) -> DataFrame:
    return matchups.score_diff_table(paired_history(spark, folder, once))


def player_features(spark: SparkSession, folder: str, columns: Sequence[str] = ("gameid", "playerid", "date")) -> DataFrame:
    """Player form with these ``columns`` of the player master and those that form is made of.

    Not written: it is read once, and its rows lie by player as the master's plan dealt them.
    """
    needed = {"gameid", "playerid", "date", *features.PLAYER_ROLLING_STATS, *columns}
    return features.player_features(new_player_master(spark, folder, [c for c in masters.PLAYER_MASTER_COLUMNS if c in needed]))


def new_player_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The player dataset as a plan that isn't written, for jobs that read it once."""
    return players.player_dataset(player_features(spark, folder, players.PLAYER_DATASET_IDS))


def player_dataset(spark: SparkSession, folder: str, once: bool = False) -> DataFrame:
    return stage(spark, folder, "player_dataset", lambda: new_player_dataset(spark, folder), once)


def matchup_requests(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "matchup_requests")


def player_lookups(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "player_lookups")
