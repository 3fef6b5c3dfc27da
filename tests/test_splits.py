"""Time splits, global positions and deterministic sampling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from boxcast.operators import splits as S


def _games(spark, n=50):
    rows = [(i, dt.date(2018, 12, 1) + dt.timedelta(days=i // 3), 2018 + i // 20) for i in range(n)]
    rows.append((999, None, 2020))
    return spark.createDataFrame(rows, "gameid long, date date, season int")


def test_fraction_split_takes_the_earliest_rows(spark):
    df = _games(spark)
    got = S.fraction_split(df, 0.2).collect()
    train = sorted(r["gameid"] for r in got if r["split"] == "train")
    assert len(train) == int(51 * 0.8)
    assert train == list(range(len(train)))
    assert [r["split"] for r in got if r["gameid"] == 999] == ["test"]


def test_earliest_rows_are_found_without_shuffling_the_others(spark):
    df = _games(spark)
    for n in (0, 1, 3, 4, 50, 51, 60):
        early = S.mark_earliest(df, n, "early").filter("early").collect()
        assert sorted(r["gameid"] for r in early) == [*range(50), 999][:n]
    plan = S.mark_earliest(df, 4, "early")._jdf.queryExecution().executedPlan().toString()
    # The day that holds the fourth row goes to one task; nothing is dealt by day.
    assert plan.count("Exchange SinglePartition") == 1 and "Exchange hashpartitioning" not in plan


def test_chronological_position_is_a_permutation(spark):
    pos = S.chronological_position(_games(spark), "pos").orderBy("pos").collect()
    assert [r["pos"] for r in pos] == list(range(1, 52))
    assert pos[-1]["gameid"] == 999


def test_date_split_drops_missing_dates(spark):
    got = S.date_split(_games(spark), "2018-12-10")
    assert got.filter(F.col("gameid") == 999).count() == 0
    assert got.filter((F.col("split") == "test") & (F.col("date") < F.lit("2018-12-10").cast("date"))).count() == 0
    assert got.filter(F.col("split") == "train").count() == 27


def test_sample_n_is_exact_and_repeatable(spark):
    df = _games(spark)
    a = sorted(r["gameid"] for r in S.sample_n(df, 10, 42).collect())
    b = sorted(r["gameid"] for r in S.sample_n(df.repartition(7), 10, 42).collect())
    assert a == b and len(set(a)) == 10
    assert S.sample_n(df, 500).count() == 51


def test_walk_forward_folds_expand(spark):
    folds = S.walk_forward_folds(_games(spark), 1)
    got = {(r["test_season"], r["role"]): r["n"] for r in folds.groupBy("test_season", "role").agg(F.count("*").alias("n")).collect()}
    assert got[(2019, "train")] == 20 and got[(2019, "test")] == 20
    assert got[(2020, "train")] == 40 and got[(2020, "test")] == 11


def test_sample_n_narrows_to_the_last_slice(spark, monkeypatch):
    monkeypatch.setattr(S, "LAST_SLICE_ROWS", 1)
    rows = spark.range(20_000).select(F.col("id").alias("gameid"))
    hashes = rows.select("gameid", F.xxhash64(F.lit(7), "gameid").alias("h")).orderBy("h").limit(5_000)
    got = sorted(r["gameid"] for r in S.sample_n(rows, 5_000, 7).collect())
    assert got == sorted(r["gameid"] for r in hashes.collect())
    same = spark.createDataFrame([(1,)] * 30, "gameid long")
    assert S.sample_n(same, 12).count() == 12 and S.sample_n(same, 0).count() == 0
