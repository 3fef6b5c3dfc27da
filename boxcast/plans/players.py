"""Player datasets: lagged form per player and the modelling table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLAYER_DATASET_IDS = ["gameid", "date", "playerid", "player", "team", "home", "away", "pts", "ast", "reb", "min", "position"]

# Fewest minutes for a game to count, and fewest such games for a player to be kept.
MIN_MINUTES = 5
MIN_GAMES = 10


def player_dataset(player_features: DataFrame, min_minutes: float = MIN_MINUTES, min_games: int = MIN_GAMES) -> DataFrame:
    """Player-game rows with real minutes, from players with enough such games.

    Rows under ``min_minutes`` (missing minutes count as 0) are dropped first,
    then players with fewer than ``min_games`` remaining rows, counting all of
    them (later games included). A window counts them, so rows that lie by
    player already aren't shuffled again.
    """
    roll = [c for c in player_features.columns if "_roll_" in c]
    df = player_features.select(*PLAYER_DATASET_IDS, *roll).filter(F.coalesce(F.col("min"), F.lit(0.0)) >= min_minutes)
    games = F.count(F.lit(1)).over(Window.partitionBy("playerid"))
    kept = df.filter(F.col("playerid").isNotNull()).withColumn("__games", games).filter(F.col("__games") >= min_games)
    return kept.drop("__games")
