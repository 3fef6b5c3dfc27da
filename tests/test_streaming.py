"""Forecasts answered from a request stream equal the batch forecasts."""

from __future__ import annotations

import datetime as dt
import random

from boxcast.plans import serving
from boxcast.streaming import current_form, start_forecast_stream, start_form_stream


def test_stream_matches_batch(spark, tmp_path):
    games = spark.createDataFrame(
        [
            (1, dt.date(2020, 1, 1), "A", "B", 0.6, 0.2),
            (2, dt.date(2020, 2, 1), "A", "B", 0.8, 0.4),
            (3, dt.date(2020, 3, 1), "C", "A", None, None),
        ],
        "gameid long, date date, home string, away string, home_win_roll_mean_5 double, diff_win_roll_mean_5 double",
    )
    ts = dt.datetime(2024, 1, 1)
    requests = spark.createDataFrame(
        [(10, ts, "A", "B"), (11, ts, "C", "B"), (12, ts, "A", "A"), (13, ts, None, "B"), (14, ts, "X", "Y")],
        "REQUEST_ID long, REQUESTED_AT timestamp_ntz, HOME string, AWAY string",
    )
    landing = str(tmp_path / "landing")
    requests.write.parquet(landing)
    out = str(tmp_path / "out")
    q = start_forecast_stream(spark, landing, games, out, str(tmp_path / "ck"), available_now=True)
    q.awaitTermination()
    streamed = spark.read.parquet(out)
    batch = serving.heuristic_win_forecast(requests, games)
    assert streamed.count() == 5
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    row = {r["request_id"]: r for r in streamed.collect()}
    assert row[10]["gameid"] == 2 and row[12]["gameid"] is None and row[14]["gameid"] is None


def test_form_does_not_depend_on_arrival(spark, tmp_path):
    draw = random.Random(5)
    rows = [(f"T{i % 3}", f"2020-01-{i % 28 + 1:02d}", i, i % 2, 80 + i % 37, i % 11 - 5) for i in range(90)]
    # Repeats, a correction, a missing value, and rows that don't count.
    rows += [*rows[:20], ("T0", "2020-01-28", 27, None, 500, None), ("T1", "soon", 999, 1, 1, 1), ("T2 ", "2020-03-01", 7, None, 3, None)]
    schema = "team string, date string, gameid long, win int, pts long, plus_minus long"
    results = []
    for attempt, cuts in enumerate((1, 4)):
        draw.shuffle(rows)
        base = tmp_path / str(attempt)
        for cut in range(cuts):
            # Each turn lands more files and starts the stream again from its checkpoint.
            spark.createDataFrame(rows[cut::cuts], schema).coalesce(1).write.mode("append").parquet(f"{base}/landing")
            source = spark.readStream.schema(schema).parquet(f"{base}/landing")
            start_form_stream(source, f"{base}/summaries", f"{base}/checkpoint", available_now=True).awaitTermination()
        results.append({r.team: tuple(r)[1:] for r in current_form(spark.read.parquet(f"{base}/summaries")).collect()})
    assert results[0] == results[1]

    games = {}
    for team, day, game, *stats in rows:
        if day != "soon":
            known = games.setdefault(team, {}).setdefault((day, game), [None] * 3)
            games[team][day, game] = [max((v for v in pair if v is not None), default=None) for pair in zip(known, stats, strict=True)]
    mean = lambda values: sum(v) / len(v) if (v := [x for x in values if x is not None]) else None
    for team, own in games.items():
        last = sorted(own, reverse=True)
        column = lambda i, n: mean([own[g][i] for g in last[:n]])
        want = (last[0][1], dt.date.fromisoformat(last[0][0]), column(1, 5), column(0, 5), column(2, 5), column(2, 10))
        assert results[0][team] == want
