"""Player search: the indexed plan returns exactly what testing every name with the pattern returns."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from boxcast.plans.serving import _required_trigrams, search_players

# Made-up player names and searches for the test.
NAMES = [
    ("Comets", "Jalen Brooks"), ("Comets", "JALEN BROOKS"), ("Comets", "Ana-Maria O'Neil"), ("Hawks", "José Álvarez"),
    ("Hawks", "Jose Alvarez"), ("Hawks", "T.J. Reed Jr."), ("Owls", "Bo"), ("Owls", "Brooks Tanner"),
    ("Owls", None), ("Comets", "Élodie Brooksworth"), ("Hawks", "  Padded Name  "),
]
SEARCHES = [
    (1, "brooks", None), (2, "BROOKS", "Owls"), (3, "jo", None), (4, "josé", None), (5, "JOSÉ", None),
    (6, "T.J.", None), (7, "", None), (8, None, None), (9, "[", None), (10, "o'ne", None), (11, "nobody here", None),
    (12, "ana-m", "Comets"), (13, "rooks", None), (14, "Bo", "Owls"), (15, "  pad", None), (16, "^j", None),
    (17, "brooks", "Nowhere"), (18, "lvarez", None),
    (19, "reed.jr", None), (20, "...", None), (21, "j.l", None), (22, "t.nner", None), (23, "brooks.", None),
]


def _expected():
    out = set()
    for rid, q, team in SEARCHES:
        if q is None:
            continue
        try:
            pat = re.compile(q, re.IGNORECASE)
        except re.error:
            continue
        for t, name in NAMES:
            if name is not None and (team is None or t == team) and pat.search(name):
                out.add((rid, name))
    return out


def test_matches_brute_force(spark):
    master = spark.createDataFrame(NAMES, "team string, player string")
    lookups = spark.createDataFrame(
        [(rid, "2024-01-01 10:00:00", q, t) for rid, q, t in SEARCHES], "REQUEST_ID long, REQUESTED_AT string, QUERY string, TEAM string"
    )
    got = search_players(lookups, master).collect()
    assert {(r["request_id"], r["player"]) for r in got} == _expected()
    ranks = {}
    for r in got:
        ranks.setdefault(r["request_id"], []).append((r["name_rank"], r["player"]))
    for rid, pairs in ranks.items():
        pairs.sort()
        assert [p for _, p in pairs] == sorted(p for _, p in pairs)
        assert [k for k, _ in pairs] == list(range(1, len(pairs) + 1))


def test_texts_that_are_no_pattern_match_nothing(spark):
    master = spark.createDataFrame([("T", "Ann Lee"), ("T", "Bob")], "team string, player string")
    texts = ["a{", "x{,3}", "[", r"^\p{L}o"]
    lookups = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "REQUEST_ID long, QUERY string, TEAM string")
    assert [(r["request_id"], r["player"]) for r in search_players(lookups, master).collect()] == [(3, "Bob")]


def test_score_table_keeps_games_whose_sides_disagree_on_the_date(spark):
    from boxcast.plans.matchups import score_matchups

    rows = [(1, None, 2020, "A", "A", "B", 90, 1.0), (1, "2020-01-02", 2020, "B", "A", "B", 80, 2.0), (2, None, 2020, "A", "A", "B", 70, 1.0)]
    table = spark.createDataFrame(rows, "gameid long, date string, season int, team string, home string, away string, pts int, pts_roll_mean_3 double")
    (game,) = score_matchups(table).collect()
    assert (game["gameid"], game["date"], game["point_spread"]) == (1, None, 10)


def test_accented_searches_use_the_index_and_unusual_letters_are_found(spark):
    # Made-up names: the Kelvin sign, the long s and the dotless i match k, s and i when case is ignored.
    names = ["Karl Stone", "Moſes Reed", "Karl Moupár", "Dıno Poe"]
    texts = ["karl", "moses", "karl moupár", "KARL MOUPÁR", "dino"]
    requests = [(i, t, None) for i, t in enumerate([*texts, *texts])]
    found = search_players(
        spark.createDataFrame(requests, "REQUEST_ID long, QUERY string, TEAM string"), spark.createDataFrame([("T", n) for n in names], "team string, player string")
    )
    want = [{names[0], names[2]}, {names[1]}, {names[2]}, {names[2]}, {names[3]}]
    rows = found.collect()
    assert [{r["player"] for r in rows if r["request_id"] == i} for i in range(len(requests))] == want * 2
    grams = spark.createDataFrame([("karl moupár",)], "query string").select(_required_trigrams(F.col("query"))).first()[0]
    assert set(grams) == {"kar", "arl", "rl ", "l m", " mo", "mou", "oup"}
