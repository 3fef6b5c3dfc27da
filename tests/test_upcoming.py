"""Forecast rows for games not yet played, matchup tables and games that don't pair up."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from boxcast.plans.features import extended_team_features, team_features
from boxcast.plans.matchups import score_diff_matchups, unmatched_games, win_matchups

BOX = "fgm long, fga long, `3pm` long, fta long, oreb long, tov long, reb long, ast long, stl long, blk long, plus_minus long"
GAMES = f"gameid long, date date, season int, team string, home string, away string, win int, pts long, {BOX}"


def _day(n):
    return dt.date(2020, 1, 1) + dt.timedelta(days=n)


def _games(n=40):
    draw, rows = random.Random(4), []
    for g in range(n):
        home, away = draw.sample("ABCD", 2)
        for team in (home, away):
            points = draw.randrange(80, 120)
            rows.append((g, None if g == 9 else _day(3 * g), 2020 + g // 20, team, home, away, int(team == home), points, 40, 80, 10, 20, 10, 12, 40, 20, 7, 5, points - 100))
    return rows


def test_matchup_tables_carry_the_full_history(spark):
    wide = extended_team_features(spark.createDataFrame(_games(), GAMES))
    win, scores = win_matchups(wide), score_diff_matchups(wide)
    types = dict(win.dtypes)
    history = [c for c in wide.columns if "_roll_" in c or "_hist_" in c or c == "rest_days"]
    assert {"plus_minus_roll_mean_10", "pts_hist_mean", "rest_days"} <= set(history)
    for side in ("home", "away", "diff"):
        assert [c for c in win.columns if c.startswith(f"{side}_") and c[len(side) + 1 :] in history] == [f"{side}_{c}" for c in history]
    assert (types["home_rest_days"], types["home_win"], types["away_win"]) == ("int",) * 3
    assert dict(wide.dtypes)["days_since_last_game"] == "int"
    assert {"home_pts", "away_pts", "diff_win_roll_mean_5"} <= set(scores.columns) and not {"diff_pts", "home_win"} & set(scores.columns)
    assert win.count() == scores.count() == 40


def test_every_lost_game_has_its_reason(spark):
    lost = {100: ["A"], 101: ["A", "B", "C"], 102: ["A", "C"], 103: ["A", "B"], 104: ["A", "A"]}
    rows = _games(4)
    for game, teams in lost.items():
        for i, team in enumerate(teams):
            rows.append((game, None if game == 103 and i else _day(game), 2020, team, "A", "B", 1, 90, 40, 80, 10, 20, 10, 12, 40, 20, 7, 5, 0))
    master = spark.createDataFrame(rows, GAMES)
    found = {r.gameid: (r.team_rows, r.teams, r.reason) for r in unmatched_games(master, win_matchups(extended_team_features(master))).collect()}
    assert found == {
        100: (1, 1, "no opponent"), 101: (3, 3, "repeated rows"), 102: (2, 2, "side missing"), 103: (2, 2, "sides disagree"), 104: (2, 1, "no opponent"),
    }
