"""Player tables: repeated records cost nothing, and rows with their form are shuffled once."""

from __future__ import annotations

from pyspark.sql import functions as F

from boxcast.operators.joins import deal_rows
from boxcast.plans.features import player_features
from boxcast.plans.masters import BOX_STATS, THREE_POINT_RENAMES, player_master
from boxcast.plans.players import player_dataset

RAW_STATS = [{new: old for old, new in THREE_POINT_RENAMES.items()}.get(c, c) for c in BOX_STATS]


def _master(spark):
    # Made-up players: two records for one name, each sent three times.
    box = spark.createDataFrame([(g, p, "2020-01-%02d" % g, n) for g in range(1, 13) for p, n in ((1, "Al Poe"), (2, "Bo Fry"), (2, "Bo Fry"))], "gameid long, playerid long, date string, player string")
    box = box.withColumns({"team": F.lit("A"), "home": F.lit("A"), "away": F.lit("B"), "min": F.lit("20"), **{c: F.lit(1.0) for c in RAW_STATS}})
    bio = [("Al Poe", 2015, 2020, "G", "6-1", 180.0, None, None), ("Al Poe", 2018, 2021, "F", "6-9", 220.0, None, None)] * 3
    return player_master(box, spark.createDataFrame(bio, "PlayerName string, From int, To int, Pos string, Ht string, Wt double, BirthDate string, Colleges string"))


def test_repeated_records_are_dropped_before_they_multiply_games(spark):
    master = _master(spark)
    assert {(r["player"], r["position"]): r["count"] for r in master.groupBy("player", "position").count().collect()} == {
        ("Al Poe", "G"): 12, ("Al Poe", "F"): 12, ("Bo Fry", None): 12,
    }
    above, found, _ = master._jdf.queryExecution().executedPlan().toString().partition("Join")
    assert found and "Aggregate" not in above


def test_values_not_asked_for_tell_rows_apart_but_are_not_shuffled(spark):
    # Made-up corrections of one game: rows differ in a value, or only in which of two values is missing.
    stats = [(5.0, None), (None, 5.0), (5.0, 5.0), (5.0, None), (6.0, 5.0)]
    box = spark.createDataFrame([(1, 1, "2020-01-01", "Al Poe", *s) for s in stats], "gameid long, playerid long, date string, player string, stl double, blk double")
    box = box.withColumns({"team": F.lit("A"), "home": F.lit("A"), "away": F.lit("B"), "min": F.lit("20"), **{c: F.lit(1.0) for c in RAW_STATS if c not in box.columns}})
    bio = spark.createDataFrame([], "PlayerName string, From int, To int, Pos string, Ht string, Wt double, BirthDate string, Colleges string")
    few = player_master(box, bio, columns=["gameid", "playerid", "pts"])
    assert few.columns == ["gameid", "playerid", "pts"] and few.count() == player_master(box, bio).count() == 4
    dealt = few._jdf.queryExecution().optimizedPlan().toString().partition("RepartitionByExpression")[0]
    assert "stl" not in dealt and "blk" not in dealt and "team" not in dealt


def test_player_form_is_not_shuffled_again(spark):
    dataset = player_dataset(player_features(_master(spark)))
    assert dataset.count() == 36
    above, found, below = dataset._jdf.queryExecution().executedPlan().toString().partition("stddev_samp(")
    assert found and "Exchange hashpartitioning" not in above and below.count("Exchange hashpartitioning(playerid") == 1


def test_tasks_grow_with_the_rows(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(100 * cores).withColumn("playerid", F.col("id") % 1_000)
    assert deal_rows(rows, "playerid").rdd.getNumPartitions() == cores
    dealt = deal_rows(rows, "playerid", rows_per_task=20)
    assert dealt.rdd.getNumPartitions() == 5 * cores and dealt.count() == 100 * cores
    assert "REPARTITION_BY_NUM" in _master(spark)._jdf.queryExecution().executedPlan().toString()
