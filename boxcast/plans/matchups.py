"""Matchup tables: one row per game with the home and away sides side by side.

Three shapes are built from team features:

* ``win_matchups``  ids, ``home_win``, each side's history columns and their
  home-minus-away differences (``diff_*``);
* ``score_diff_matchups``  the same with ``home_pts``/``away_pts`` targets;
* ``score_matchups``  each side's rolling form, rest and game counter, five
  interaction columns and four score targets (home, away, spread, total).

Only games with exactly two feature rows are paired: one-sided games, games
with a stray third team and games with a re-sent corrected row are left out,
so no game is multiplied by the pairing join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from boxcast.functions.parsing import null_non_finite
from boxcast.operators.joins import pair_sides

# Name markers of columns that hold only pre-game history.
HISTORY_MARKERS = ["_rolling_", "_roll_", "_lag_", "_expanding_", "_hist_", "_prev_", "rest_days"]
MATCHUP_IDS = ["gameid", "date", "season", "home", "away"]


def history_columns(df: DataFrame, keep_exact) -> list[str]:
    """Columns named in ``keep_exact`` or carrying a history marker, in table order."""
    return [c for c in df.columns if c in keep_exact or any(m in c for m in HISTORY_MARKERS)]


def _numeric(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)}


def add_side_differences(df: DataFrame, exclude: set[str]) -> DataFrame:
    """``diff_x = home_x - away_x`` for every numeric home_/away_ pair not excluded."""
    num = _numeric(df)
    diffs = {}
    for c in df.columns:
        if not c.startswith("home_") or c in exclude:
            continue
        a = "away_" + c[len("home_"):]
        if a in df.columns and c in num and a in num:
            diffs["diff_" + c[len("home_"):]] = F.col(f"`{c}`") - F.col(f"`{a}`")
    return df.withColumns(diffs) if diffs else df


def paired_history(team_features: DataFrame) -> DataFrame:
    """One row per complete game: ids and both sides' results (win, pts) and history."""
    kept = history_columns(team_features, {"gameid", "date", "team", "home", "away", "season", "win", "pts", "rest_days"})
    return pair_sides(team_features.select(*[F.col(f"`{c}`") for c in kept]), MATCHUP_IDS)


def win_matchups(team_features: DataFrame) -> DataFrame:
    """One row per complete game: ids, home_win, both sides' history and differences."""
    return win_table(paired_history(team_features))


def win_table(paired: DataFrame) -> DataFrame:
    """:func:`win_matchups` from the rows of :func:`paired_history`."""
    m = paired.drop("home_pts", "away_pts").withColumn("home_win", F.col("home_win").cast("int"))
    m = add_side_differences(m, {"home_win"})
    base = ["gameid", "date", "season", "home", "away", "home_win"]
    return m.select(*base, *[F.col(f"`{c}`") for c in m.columns if c not in base])


def score_diff_matchups(team_features: DataFrame) -> DataFrame:
    """As :func:`win_matchups` but with the two teams' points as targets."""
    return score_diff_table(paired_history(team_features))


def score_diff_table(paired: DataFrame) -> DataFrame:
    """:func:`score_diff_matchups` from the rows of :func:`paired_history`."""
    m = add_side_differences(paired.drop("home_win", "away_win"), {"home_pts"})
    base = ["gameid", "date", "season", "home", "away", "home_pts", "away_pts"]
    return m.select(*base, *[F.col(f"`{c}`") for c in m.columns if c not in base])


# Interaction columns of score_matchups: (output, left, right), each left minus right.
INTERACTIONS = [
    ("net_rating_diff", "home_net_rating_roll_mean_5", "away_net_rating_roll_mean_5"),
    ("home_off_vs_away_def", "home_off_rating_roll_mean_5", "away_def_rating_roll_mean_5"),
    ("away_off_vs_home_def", "away_off_rating_roll_mean_5", "home_def_rating_roll_mean_5"),
    ("pace_diff", "home_possessions_roll_mean_5", "away_possessions_roll_mean_5"),
]
SIDE_EXTRAS = ["days_since_last_game", "back_to_back", "team_game_number"]


def score_matchups(team_features: DataFrame) -> DataFrame:
    """Per game: both sides' rolling form, rest and game counter, interactions and score targets."""
    num = _numeric(team_features)
    feats = [c for c in team_features.columns if c in num and ("_roll_" in c or c in SIDE_EXTRAS)]
    safe = team_features.select("gameid", "date", "season", "team", "home", "away", "pts", *feats)
    # Both sides of a game belong together even if they disagree on its date; the home row's date and season count.
    m = pair_sides(safe, ["gameid"]).withColumns({"date": F.col("home_date"), "season": F.col("home_season")})
    cols = set(m.columns)
    extra = {}
    for out, a, b in INTERACTIONS:
        if a in cols and b in cols:
            extra[out] = F.col(a) - F.col(b)
    if {"home_possessions_roll_mean_5", "away_possessions_roll_mean_5"} <= cols:
        extra["expected_pace"] = (F.col("home_possessions_roll_mean_5") + F.col("away_possessions_roll_mean_5")) / 2
    m = m.withColumns(extra)
    m = m.withColumns(
        {
            "point_spread": F.col("home_pts") - F.col("away_pts"),
            "total_points": F.col("home_pts") + F.col("away_pts"),
        }
    )
    side = [f"home_{c}" for c in feats] + [f"away_{c}" for c in feats]
    out = m.select("gameid", "date", "season", *side, *extra.keys(), "home_pts", "away_pts", "point_spread", "total_points")
    return null_non_finite(out)


def unmatched_games(team_master: DataFrame, win_matchups: DataFrame) -> DataFrame:
    """Every game without a row in ``win_matchups``: its rows and teams in the master table, and the first reason that holds."""
    side = lambda name: F.count_if(F.col("team") == F.col(name)) == 1
    games = team_master.groupBy("gameid").agg(
        F.count(F.lit(1)).alias("team_rows"), F.count_distinct("team").alias("teams"), (side("home") & side("away")).alias("sides")
    )
    reason = (
        F.when(F.col("teams") <= 1, "no opponent")
        .when(F.col("team_rows") > 2, "repeated rows")
        .when(~F.col("sides"), "side missing")
        .otherwise("sides disagree")
    )
    return games.join(win_matchups.select("gameid"), "gameid", "left_anti").select("gameid", "team_rows", "teams", reason.alias("reason"))
