"""Lookups for requests: latest meeting of two teams and latest row of a player."""

from __future__ import annotations

import datetime as dt

from boxcast.plans.serving import latest_matchup, latest_snapshot


def _day(n: int) -> dt.date:
    return dt.date(2020, 1, n)


def test_latest_matchup_finds_every_kind(spark):
    games = [
        (1, _day(1), "A", "B"), (2, _day(5), "A", "B"), (3, _day(5), "A", "B"), (4, None, "A", "B"),
        (5, _day(9), "A", "C"), (6, _day(7), "D", "E"), (7, _day(8), "F", "E"),
    ]
    requests = [
        (10, "A", "B"), (11, "B", "A"), (12, "A", "E"), (13, "D", "E"), (14, "D", "C"), (15, "B", "E"),
        (16, "A", "A"), (17, None, "B"), (18, "A", None), (19, "a", "b"),
    ]
    got = latest_matchup(
        spark.createDataFrame(requests, "REQUEST_ID long, HOME string, AWAY string"),
        spark.createDataFrame(games, "gameid long, date date, home string, away string"),
    )
    assert {r["request_id"]: (r["gameid"], r["match_kind"], r["date"]) for r in got.collect()} == {
        10: (3, "exact", _day(5)),
        11: (None, "none", None),
        12: (5, "fallback", _day(9)),
        13: (6, "exact", _day(7)),
        14: (5, "fallback", _day(9)),
        15: (7, "fallback", _day(8)),
        16: (None, "rejected", None),
        17: (None, "rejected", None),
        18: (None, "rejected", None),
        19: (None, "none", None),
    }


def test_latest_snapshot_prefers_the_requested_team(spark):
    rows = [
        ("Ann Lee", "A", 1, _day(1)), ("Ann Lee", "A", 2, _day(3)), ("Ann Lee", "B", 3, _day(6)), ("Ann Lee", "B", 4, _day(6)),
        ("Ann Lee", "B", 9, None), ("Bo Ray", None, 5, None), (None, "A", 6, _day(9)),
    ]
    form = ", ".join(f"{s}_roll_mean_5 double" for s in ("pts", "reb", "ast", "min"))
    history = spark.createDataFrame([(*r, float(r[2]), 0.0, 0.0, None) for r in rows], f"player string, team string, gameid long, date date, {form}")
    lookups = [(1, "Ann Lee", None), (2, "Ann Lee", "A"), (3, "Ann Lee", "C"), (4, "Bo Ray", "A"), (5, "ann lee", None), (6, None, "A")]
    got = latest_snapshot(spark.createDataFrame(lookups, "REQUEST_ID long, QUERY string, TEAM string"), history).collect()
    assert {r["request_id"]: (r["gameid"], r["team"], r["pts_roll_mean_5"]) for r in got} == {
        1: (4, "B", 4.0), 2: (2, "A", 2.0), 3: (4, "B", 4.0), 4: (5, None, 5.0),
    }
