"""Forecast reports, correlation pruning, player data and table formats on rows small enough to check by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from boxcast.operators.metrics import class_report
from boxcast.plans.experiments import best_by
from boxcast.plans.players import PLAYER_DATASET_IDS, player_dataset
from boxcast.sources.tables import read_table, write_table

DAY = dt.date(2020, 1, 1)
FORECASTS = "gameid long, date date, home_pts long, away_pts long, pred_home_pts double, pred_away_pts double"


def test_class_report(spark):
    rows = [(1, 1)] * 3 + [(1, 0)] + [(0, 1)] * 2 + [(0, 0)] * 2
    got = {r.label: tuple(r)[1:] for r in class_report(spark.createDataFrame(rows, "y int, pred int")).collect()}
    assert got["0"] == pytest.approx((2 / 3, 0.5, 4 / 7, 4)) and got["1"] == pytest.approx((0.6, 0.75, 2 / 3, 4))
    assert got["macro avg"] == pytest.approx(((2 / 3 + 0.6) / 2, 0.625, (4 / 7 + 2 / 3) / 2, 8)) == got["weighted avg"]


def test_best_model_takes_the_earlier_of_equals(spark):
    results = spark.createDataFrame([("x", "late", 0.5), ("x", "early", 0.5), ("x", "worse", 0.7), ("y", "late", None), ("y", "worse", 0.9)], "target string, model_name string, mae double")
    order = ["early", "late", "worse"]
    assert {r.target: r.model_name for r in best_by(results, "mae", order, highest=False, group=["target"]).collect()} == {"x": "early", "y": "worse"}
    assert tuple(best_by(results, "mae", order).first()) == ("worse", 0.9)


def test_player_dataset_needs_minutes_and_games(spark):
    games = {"enough": [5.0] * 10, "too few": [30.0] * 9 + [4.9, None]}
    rows = [(i, DAY, p, name, "T", "T", "U", 1, 1, 1, minutes, "G", 0.5) for p, (name, all_) in enumerate(games.items()) for i, minutes in enumerate(all_)]
    schema = "gameid long, date date, playerid long, player string, team string, home string, away string, pts long, ast long, reb long, min double, position string, pts_roll_mean_3 double"
    got = player_dataset(spark.createDataFrame(rows, schema).selectExpr("*", "1 AS unused"))
    assert got.columns == [*PLAYER_DATASET_IDS, "pts_roll_mean_3"]
    assert [(r.player, r["count"]) for r in got.groupBy("player").count().collect()] == [("enough", 10)]


@pytest.mark.parametrize("suffix", ["parquet", "csv"])
def test_tables_are_replaced_and_read_back(spark, tmp_path, suffix):
    path = str(tmp_path / f"table.{suffix}")
    for rows in ([(1, "x")], [(2, 'a "quoted", text'), (3, None)]):
        write_table(spark.createDataFrame(rows, "i int, name string"), path)
    assert sorted(map(tuple, read_table(spark, path).collect())) == [(2, 'a "quoted", text'), (3, None)]
    with pytest.raises(ValueError):
        read_table(spark, "table.xlsx")
