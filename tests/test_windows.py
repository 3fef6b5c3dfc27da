"""History windows split by time bucket equal the plain per-entity window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from boxcast.operators.windows import month_bucket, rolling_columns, time_order, with_history_windows, with_running_means, with_running_number
from boxcast.plans.features import player_features


def _rows():
    out = []
    start = dt.date(2019, 10, 20)
    gid = 1000
    # A hot team with many games across months, some on the same day, and a few without a date.
    for i in range(120):
        gid += 1
        out.append(("Hot", gid, start + dt.timedelta(days=i // 2), float(i % 13), None if i % 17 == 0 else float(i)))
    for i in range(5):
        gid += 1
        out.append(("Hot", gid, None, float(i), float(i)))
    for i in range(9):
        gid += 1
        out.append(("Cold", gid, start + dt.timedelta(days=40 * i), float(i), float(2 * i)))
    return out


def _frame(spark):
    return spark.createDataFrame(_rows(), "team string, gameid long, date date, pts double, x double")


def test_bounded_windows_match_plain_window(spark):
    df = _frame(spark)
    got = with_history_windows(df, "team", lambda w: rolling_columns(w, ["pts", "x"], (3, 5)), reach=5)
    w = Window.partitionBy("team").orderBy(*time_order())
    want = df.withColumns(rolling_columns(w, ["pts", "x"], (3, 5)))
    cols = [c for c in want.columns if "_roll_" in c]
    a = {r["gameid"]: tuple(r[c] for c in cols) for r in got.collect()}
    b = {r["gameid"]: tuple(r[c] for c in cols) for r in want.collect()}
    assert a.keys() == b.keys()
    for k in a:
        for u, v in zip(a[k], b[k]):
            assert (u is None and v is None) or abs(u - v) < 1e-9, (k, a[k], b[k])


def test_whole_rows_are_ranked_and_shuffled_once(spark):
    df = _frame(spark).withColumn("note", F.concat("team", F.lit("!")))
    build = lambda w: rolling_columns(w, ["pts"], (3,))
    got = with_history_windows(df, "team", build, reach=3, reads=["pts"])
    want = with_history_windows(df, "team", build, reach=3)
    assert got.columns == want.columns and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    # The search for the last rows of each month stands only in the union's second part, and doesn't carry the note.
    first, _, second = got._jdf.queryExecution().optimizedPlan().toString().partition("Union")[2].partition("Join Inner")
    assert second and "row_number()" not in first and "row_number()" in second and "note#" not in second.partition("LogicalRDD")[0]


def test_form_means_and_numbers_share_one_shuffle_of_whole_rows(spark):
    df = _frame(spark).withColumns({"season": F.when(F.col("gameid") % 50 > 0, F.year("date")), "note": F.concat("team", F.lit("!"))})
    build = lambda w: rolling_columns(w, ["pts"], (10,))
    got = with_history_windows(df, "team", build, reach=10, reads=["pts"], means={"x_hist": "x"}, number=("n", "season"))
    w = Window.partitionBy("team").orderBy(*time_order())
    means = {"x_hist": F.avg("x").over(w.rowsBetween(Window.unboundedPreceding, -1))}
    number = {"n": F.row_number().over(Window.partitionBy("team", "season").orderBy(*time_order()))}
    want = df.withColumns({**build(w), **means, **number})
    assert got.columns == want.columns
    rounded = lambda table: sorted(str([round(v, 9) if isinstance(v, float) else v for v in row]) for row in table.collect())
    assert rounded(got) == rounded(want)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = got.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # What stands before the union of rows and copies is the way of whole rows.
    assert plan.partition("Union")[0].count("Exchange hashpartitioning") == 1


def test_running_means_and_numbers_match_plain_window(spark):
    df = _frame(spark)
    got = with_running_number(with_running_means(df, "team", {"x_hist": "x"}), "team", "n")
    w = Window.partitionBy("team").orderBy(*time_order())
    want = df.withColumns(
        {"x_hist": F.avg("x").over(w.rowsBetween(Window.unboundedPreceding, -1)), "n": F.row_number().over(w)}
    )
    a = {r["gameid"]: (r["x_hist"], r["n"]) for r in got.collect()}
    b = {r["gameid"]: (r["x_hist"], r["n"]) for r in want.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][1] == b[k][1]
        assert (a[k][0] is None and b[k][0] is None) or abs(a[k][0] - b[k][0]) < 1e-9


def test_player_form_counts_earlier_games_only(spark):
    day = dt.date(2020, 1, 1)
    rows = [(7, i, day + dt.timedelta(days=i), float(i), None, 1.0, 10.0) for i in range(4)]
    rows += [(7, 50, None, 99.0, 1.0, 1.0, 10.0), (None, 1, day, 5.0, 5.0, 5.0, 5.0), (None, 2, day, 6.0, 6.0, 6.0, 6.0)]
    games = spark.createDataFrame(rows, "playerid long, gameid long, date date, pts double, reb double, ast double, min double")
    got = {(r["playerid"], r["gameid"]): r for r in player_features(games).collect()}
    assert len(got) == len(rows)
    assert [got[7, i]["pts_roll_mean_3"] for i in (0, 1, 2, 3, 50)] == [None, 0.0, 0.5, 1.0, 2.0]
    assert [got[7, i]["pts_roll_std_3"] for i in (0, 1, 3, 50)] == [None, None, 1.0, 1.0]
    assert got[7, 50]["reb_roll_mean_10"] is None
    assert got[None, 2]["pts_roll_mean_3"] is None


def test_undated_rows_are_spread_and_keep_their_order(spark):
    rows = [(i * 700, None if i % 3 else dt.date(2020, 1, 1 + i % 28)) for i in range(60)] + [(None, None)]
    games = spark.createDataFrame(rows, "gameid long, date date")
    buckets = games.select("date", month_bucket().alias("bucket")).filter("date IS NULL").select("bucket").distinct()
    assert buckets.count() > 20
    numbered = with_running_number(games, [], "n").orderBy("n").collect()
    want = sorted(rows, key=lambda r: (r[1] is None, r[1] or dt.date.max, r[0] is None, r[0] or 0))
    assert [(r["gameid"], r["date"]) for r in numbered] == want
