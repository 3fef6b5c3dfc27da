"""Name audits, isotonic corrections and forest rankings on rows built here."""

from __future__ import annotations

import numpy as np
import pytest

from boxcast.operators.models import forest_regressor
from boxcast.operators.policies import report_features, score_column_status
from boxcast.plans.experiments import corrected_forecasts
from boxcast.plans.explain import player_forests


def test_columns_of_the_played_game_are_suspicious():
    status = dict(score_column_status(["gameid", "home_pts", "total_points", "home_reb", "home_REB", "away_opp_pts_x", "home_plus_minus_roll_mean_5", "home_pts_roll_mean_3"]))
    assert [c for c, s in status.items() if s == "target"] == ["home_pts", "total_points"]
    assert [c for c, s in status.items() if s == "suspicious"] == ["home_reb", "away_opp_pts_x", "home_plus_minus_roll_mean_5"]


def test_report_features_leave_out_results(spark):
    games = spark.createDataFrame([], "gameid long, date date, season int, home string, home_win int, away_win int, home_pts long, diff_x double")
    assert report_features(games) == ["gameid", "season", "away_win", "diff_x"]


def pooled(points: list[tuple[float, float]]) -> tuple[list[float], list[float]]:
    """Isotonic fit by pooling neighbours that fall, one pool per known probability at first."""
    known = sorted({p for p, _ in points})
    pools = [[[p], sum(y for q, y in points if q == p), sum(q == p for q, _ in points)] for p in known]
    i = 0
    while i + 1 < len(pools):
        if pools[i][1] / pools[i][2] > pools[i + 1][1] / pools[i + 1][2]:
            pools[i] = [a + b for a, b in zip(pools[i], pools.pop(i + 1), strict=True)]
            i = max(0, i - 1)
        else:
            i += 1
    return known, [total / n for ps, total, n in pools for _ in ps]


def test_corrections_learn_from_earlier_seasons_only(spark):
    draw = np.random.default_rng(2)
    rows = [(2019 + i % 3, i, int(draw.random() < (p := round(float(draw.random()), 2)) ** 2), p) for i in range(400)]
    schema = "test_season int, gameid long, home_win int, prob double"
    got = corrected_forecasts(spark.createDataFrame([*rows, (2020, 999, None, 0.5)], schema)).collect()
    assert sorted(r.gameid for r in got) == sorted(r[1] for r in rows if r[0] > 2019)
    for season in (2020, 2021):
        known, values = pooled([(p, y) for s, _, y, p in rows if s < season])
        for r in got:
            if r.test_season == season:
                assert r.calibrated_probability == pytest.approx(np.interp(r.raw_probability, known, values), abs=1e-9)
    assert corrected_forecasts(spark.createDataFrame(rows[::3], schema)).count() == 0


def test_player_forests_find_the_feature_that_counts(spark):
    draw = np.random.default_rng(4)
    rows = [(float(10 * a + c), float(b) if i % 9 else None, a, b if i % 7 else None, c) for i, (a, b, c) in enumerate(draw.random((600, 3)).tolist())]
    table = spark.createDataFrame(rows, "pts double, reb double, a_roll_x double, b_roll_x double, min double")
    got = player_forests(table, ["pts", "reb"], k=2, forest=forest_regressor(trees=5, depth=4, leaf=10)).collect()
    assert [(r.target, r["rank"]) for r in got] == [("pts", 1), ("pts", 2), ("reb", 1), ("reb", 2)]
    assert [got[0].feature, got[2].feature] == ["a_roll_x", "b_roll_x"] and got[0].importance > 0.8 and sum(r.importance for r in got[:2]) <= 1
