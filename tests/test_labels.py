"""Labels, ratings and lenient numbers at their boundaries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from boxcast.functions import labels, parsing, ratings


def column(spark, values, kind, expression):
    """``expression`` of each value, in order."""
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r[0] for r in rows.orderBy("i").select(expression(F.col("v"))).collect()]


def test_forecast_labels(spark):
    chances = [None, 0.3, 0.31, 0.4, 0.41, 0.5, 0.59, 0.6, 0.69, 0.7]
    assert column(spark, chances, "double", labels.outcome_label) == [None] + ["Away Win"] * 4 + ["Home Win"] * 5
    assert column(spark, chances, "double", labels.confidence_label) == [None, "High", "Moderate", "Moderate", "Low", "Low", "Low", "Moderate", "Moderate", "High"]
    assert column(spark, chances, "double", labels.favourite_label) == [None, "away", "away", "away", "close", "close", "close", "home", "home", "home"]


def test_player_labels(spark):
    nan = float("nan")
    assert column(spark, [None, nan, 17.9, 18.0, 27.9, 28.0], "double", labels.minutes_confidence) == ["Unknown", "Unknown", "Low", "Moderate", "Moderate", "High"]
    assert column(spark, [None, nan, 11.9, 12.0, 19.9, 20.0], "double", labels.scoring_form) == ["Unavailable", "Unavailable", "low", "moderate", "moderate", "high"]


def test_game_labels(spark):
    day = dt.date(2020, 3, 1)
    rows = spark.createDataFrame([("H", "A", 1, day), ("H", None, 2, day), (None, None, 3, None), ("H", "A", 4, None)], "h string, a string, g long, d date")
    found = rows.orderBy("g").select(labels.game_label(*map(F.col, "hagd"))).collect()
    assert [r[0] for r in found] == ["A @ H | 2020-03-01", "Game 2 | 2020-03-01", "Game 3", "A @ H"]


def test_ratings_of_one_side(spark):
    row = spark.createDataFrame([(80, 25, 10, 12, 100, 40, 8)], "fga int, fta int, oreb int, tov int, pts int, fgm int, `3pm` int")
    got = row.select(ratings.possessions(), ratings.rating("pts", "fga"), ratings.true_shooting_proxy(), ratings.effective_fg_pct()).first()
    assert tuple(got) == pytest.approx((93.0, 125.0, 100 / 182, 0.55))
    assert row.select(ratings.safe_divide(F.col("pts"), F.lit(0))).first()[0] is None


def test_non_finite_values_become_null(spark):
    assert column(spark, [1.5, None, float("nan"), float("inf"), -float("inf")], "double", parsing.finite_or_null) == [1.5, None, None, None, None]
