"""Feature semantics: history only, opponent pairing cardinality, side pairing and the rule-based forecast."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from boxcast.functions.labels import heuristic_home_win_probability
from boxcast.operators.joins import pair_sides
from boxcast.plans.features import add_opponent_stats, extended_team_features, team_features

STATS = "gameid long, date date, season int, team string, home string, away string, win int, pts long, fga long, fta long, oreb long, tov long, reb long, ast long, stl long, blk long"


def _games():
    rows = []
    day = dt.date(2020, 1, 1)
    for g in range(12):
        home, away = ("A", "B") if g % 2 == 0 else ("B", "A")
        d = day + dt.timedelta(days=2 * g + (g % 3))
        for team, pts in ((home, 100 + g), (away, 95 + 2 * g)):
            rows.append((g + 1, d, 2019, team, home, away, int(team == home), pts, 80, 20, 10, 12, 40, 20, 7, 5))
    return rows


def test_changing_a_game_never_changes_its_own_or_earlier_history(spark):
    base = spark.createDataFrame(_games(), STATS)
    changed = base.withColumn("pts", F.when(F.col("gameid") == 6, F.col("pts") + 40).otherwise(F.col("pts")))
    a = {(r["gameid"], r["team"]): r for r in team_features(base).collect()}
    b = {(r["gameid"], r["team"]): r for r in team_features(changed).collect()}
    history = [c for c in team_features(base).columns if "_roll_" in c or c in ("days_since_last_game", "back_to_back", "team_game_number")]
    for key in a:
        if key[0] <= 6:
            for c in history:
                assert a[key][c] == b[key][c], (key, c)
    later = [(key, c) for key in a if key[0] == 7 for c in history if a[key][c] != b[key][c]]
    assert later, "a later game should see the changed points"


def test_rest_and_rolling_values(spark):
    tf = {(r["gameid"], r["team"]): r for r in team_features(spark.createDataFrame(_games(), STATS)).collect()}
    first, second = tf[(1, "A")], tf[(2, "A")]
    assert first["days_since_last_game"] == 7.0 and first["pts_roll_mean_3"] is None
    assert second["days_since_last_game"] == 3.0 and second["back_to_back"] == 0
    assert second["pts_roll_mean_3"] == 100.0 and second["pts_roll_std_3"] is None
    third = tf[(3, "A")]
    # Team A scored 100 at home in game 1 and 97 away in game 2.
    assert math.isclose(third["pts_roll_mean_3"], 98.5)
    assert math.isclose(third["pts_roll_std_3"], math.sqrt((1.5**2 + 1.5**2) / 1))


def test_opponent_pairing_cardinality(spark):
    rows = [(1, "A", 100, 90.0), (1, "B", 95, 91.0), (2, "A", 80, 85.0), (3, "A", 1, 1.0), (3, "B", 2, 2.0), (3, "C", 3, 3.0)]
    df = spark.createDataFrame(rows, "gameid long, team string, pts long, possessions double")
    got = add_opponent_stats(df).collect()
    by_game = {}
    for r in got:
        by_game.setdefault(r["gameid"], []).append((r["team"], r["opp_team"], r["opp_pts"]))
    assert sorted(by_game[1]) == [("A", "B", 95), ("B", "A", 100)]
    assert 2 not in by_game
    assert len(by_game[3]) == 6


def test_pair_sides_keeps_only_clean_two_sided_games(spark):
    rows = [
        (1, "A", "A", "B", 1.0), (1, "B", "A", "B", 2.0),
        (2, "A", "A", "B", 3.0),
        (3, "A", "A", "B", 4.0), (3, "A ", "A", "B", 5.0),
        (4, "A", "A", "B", 6.0), (4, "B", "A", "B", 7.0), (4, "B", "A", "B", 8.0),
    ]
    df = spark.createDataFrame(rows, "gameid long, team string, home string, away string, x double")
    got = {r["gameid"]: (r["home_x"], r["away_x"]) for r in pair_sides(df, ["gameid", "home", "away"]).collect()}
    assert got == {1: (1.0, 2.0)}


def test_heuristic_probability(spark):
    cols = ["diff_win_roll_mean_5", "home_win_roll_mean_5", "home_plus_minus_roll_mean_5", "away_plus_minus_roll_mean_5"]
    rows = [(0.2, 0.6, 4.0, -2.0), (None, None, None, None), (10.0, None, 80.0, 0.0), (-90.0, 0.0, None, None)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols))
    got = [r[0] for r in df.select(heuristic_home_win_probability(df.columns)).collect()]
    s = 0.05 * (0.2 + 0.6 + 4.0 - 2.0)
    assert math.isclose(got[0], (1 / (1 + math.exp(-s)) + 0.6) / 2)
    assert math.isclose(got[1], 0.5)
    assert math.isclose(got[2], 0.95)
    assert math.isclose(got[3], 0.05)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rolling_columns_are_never_shuffled(spark):
    """They are most of the table, so every shuffle has to come before them."""
    for features in (team_features, extended_team_features):
        games = spark.createDataFrame(_games(), STATS)
        games = games.withColumns({c: F.lit(3) for c in ("fgm", "3pm", "plus_minus")})
        above, found, _ = _plan(features(games)).partition("stddev_samp(")
        assert found and "Exchange" not in above


def test_pairing_shuffles_each_row_once(spark):
    rows = [(1, "A", "A", "B", 1.0), (1, "B", "A", "B", None), (2, "A", "A", "B", 3.0), (2, "B", "B", "A", 4.0)]
    paired = pair_sides(spark.createDataFrame(rows, "gameid long, team string, home string, away string, x double"), ["gameid", "home", "away"])
    assert [tuple(r) for r in paired.collect()] == [(1, "A", "B", "A", 1.0, "B", None)]
    assert _plan(paired).partition("Initial Plan")[0].count("Exchange") == 1
