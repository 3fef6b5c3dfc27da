"""Batch versions of the forecast pages' lookups, for whole request tables.

Each page query (search a player, take their latest row, find the latest
meeting of two teams, label a game) runs here for every request or entity at
once, as joins against small per-entity lookup tables rather than a loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxcast.functions.labels import (
    confidence_label,
    favourite_label,
    game_label,
    heuristic_home_win_probability,
    minutes_confidence,
    outcome_label,
    scoring_form,
)
from boxcast.operators.joins import broadcast_if_small
from boxcast.operators.ranking import chronological_tail, latest_key, top_n_per_group

# Row bound under which the distinct player-name list is broadcast to the search join.
NAME_BROADCAST_ROWS = 5_000_000
# Row bound under which the requests are broadcast to the names found for their texts.
REQUEST_BROADCAST_ROWS = 5_000_000

# Whether the engine that matches the names can compile a search text.
VALID_PATTERN = "try_reflect('java.util.regex.Pattern', 'compile', query) IS NOT NULL"


# Searches that the trigram index can answer: plain text, in which a dot stands for any character.
INDEXED_QUERY = r"^[\p{L}0-9 '.\-]{3,}$"
# Trigrams that a match is sure to hold as they are.
PLAIN_TRIGRAM = r"^[a-z0-9 '\-]{3}$"
# Letters outside ASCII that match an ASCII letter when case is ignored; names with one aren't indexed.
UNUSUAL_LETTERS = "[\u017f\u212a\u0131\u0130]"


def _trigrams(text: Column) -> Column:
    """Distinct lower-cased 3-character windows of a text of length 3 or more."""
    low = F.lower(text)
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(low) - 2), lambda i: F.substring(low, i, 3)))


def _required_trigrams(query: Column) -> Column:
    """Trigrams that every match of an indexed search contains; none for other searches."""
    return F.when(query.rlike(INDEXED_QUERY), F.filter(_trigrams(query), lambda gram: gram.rlike(PLAIN_TRIGRAM))).otherwise(F.array().cast("array<string>"))


def search_players(lookups: DataFrame, player_master: DataFrame) -> DataFrame:
    """For each search, the distinct non-null player names matching its text, ranked by name.

    The text is a case-insensitive regular expression found anywhere in the
    name; an empty text matches every name, and a NULL or invalid pattern
    matches nothing. With a team filter only names seen on that team count
    (an equi-join on team).

    Each distinct text and team is searched and ranked once, however many
    requests ask for it. Without a team filter, searches for text (see
    ``INDEXED_QUERY``) that every match must hold at least three plain
    characters of in a row go through a trigram index: each joins only the
    names with its rarest trigram and tests those. The remaining searches
    (other patterns, short text) and names (see ``UNUSUAL_LETTERS``) are tested
    pairwise against the size-checked, broadcast distinct name list.
    """
    asked = lookups.select(
        F.col("REQUEST_ID").alias("request_id"), F.struct(F.col("QUERY").alias("query"), F.col("TEAM").alias("req_team")).alias("search")
    ).filter(F.col("search.query").isNotNull())
    req = asked.select("search").distinct().select("search", "search.*").filter(VALID_PATTERN)
    req = req.withColumn("__pattern", F.concat(F.lit("(?iu)"), F.col("query")))
    matches = F.expr("regexp(player, __pattern)")
    names = player_master.select("team", "player").filter(F.col("player").isNotNull()).distinct()
    by_team = req.filter(F.col("req_team").isNotNull()).join(
        names, F.col("req_team") == F.col("team"), "inner"
    ).filter(matches)

    any_team = req.filter(F.col("req_team").isNull())
    indexed = F.size(_required_trigrams(F.col("query"))) > 0
    distinct_names = names.select("player").distinct()
    is_plain = ~F.col("player").rlike(UNUSUAL_LETTERS)
    # Trigram index of the names, and how many names hold each trigram.
    index = (
        distinct_names.filter(is_plain & (F.length("player") >= 3))
        .select("player", F.explode(_trigrams(F.col("player"))).alias("gram"))
    )
    gram_names = index.groupBy("gram").agg(F.count(F.lit(1)).alias("__names"))
    wanted = any_team.select("search", "__pattern", F.explode(_required_trigrams(F.col("query"))).alias("gram"))
    rarest = wanted.join(gram_names, "gram", "inner").groupBy("search", "__pattern").agg(
        F.min_by("gram", "__names").alias("gram")
    )
    by_index = rarest.join(index, "gram", "inner").filter(matches)

    other_names = broadcast_if_small(distinct_names.filter(~is_plain), NAME_BROADCAST_ROWS)
    all_names = broadcast_if_small(distinct_names, NAME_BROADCAST_ROWS)
    indexed_rest = any_team.filter(indexed).join(other_names, matches, "inner")
    patterns = any_team.filter(~indexed).join(all_names, matches, "inner")

    hits = by_team.select("search", "player")
    for part in (by_index, indexed_rest, patterns):
        hits = hits.unionByName(part.select("search", "player"))
    w = Window.partitionBy("search").orderBy("player")
    ranked = hits.distinct().withColumn("name_rank", F.row_number().over(w).cast("int"))
    # Dealt by name, so that a text that many ask for and many names match isn't answered by one task.
    answers = ranked.repartition("player").join(broadcast_if_small(asked, REQUEST_BROADCAST_ROWS), "search")
    return answers.select("request_id", "player", "name_rank")


def latest_snapshot(lookups: DataFrame, player_dataset: DataFrame) -> DataFrame:
    """For each lookup naming a player exactly, that player's most recent row.

    Rows on the requested team win when the player has any; otherwise all of
    the player's rows count. Latest means the newest known date, then the
    largest gameid. Histories are reduced to one row per player and team
    before lookups join them.
    """
    req = lookups.select(F.col("REQUEST_ID").alias("request_id"), F.col("QUERY").alias("query"), F.col("TEAM").alias("req_team"))
    kept = F.struct("gameid", "date", "pts_roll_mean_5", "reb_roll_mean_5", "ast_roll_mean_5", "min_roll_mean_5")
    latest = player_dataset.groupBy("player", "team").agg(F.max_by(kept, latest_key()).alias("latest"))
    rows = latest.select("player", "team", "latest.*")
    cand = req.join(rows, F.col("query") == F.col("player"), "inner")
    team_hit = F.coalesce(F.col("team") == F.col("req_team"), F.lit(False))
    order = [team_hit.desc(), F.col("date").desc_nulls_last(), F.col("gameid").desc()]
    best = top_n_per_group(cand, ["request_id"], order, 1, "__r")
    return best.select(
        "request_id", "player", "team", "gameid", "date",
        "pts_roll_mean_5", "reb_roll_mean_5", "ast_roll_mean_5", "min_roll_mean_5",
    )


def _latest_by(m: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Latest (date, gameid) game per key group via a partially aggregated max."""
    agg = m.groupBy(*keys).agg(F.max(F.struct(latest_key().alias("k"), F.col("date"))).alias("__best"))
    return agg.select(
        *[F.col(k).alias(f"{prefix}_{k}") for k in keys],
        F.col("__best.k").alias(f"{prefix}_key"),
        F.col("__best.k.__gameid").alias(f"{prefix}_gameid"),
        F.col("__best.date").alias(f"{prefix}_date"),
    )


def latest_matchup(requests: DataFrame, win_matchups: DataFrame) -> DataFrame:
    """For each requested (home, away) pairing, the most recent game to base a forecast on.

    Exact pairing first; failing that the newer of the latest game with the
    same home team and the latest with the same away team ('fallback');
    else 'none'. Requests with a missing team or the same team twice are
    'rejected'. The three lookups are small per-team or per-pair tables.
    """
    m = win_matchups.select("gameid", "date", "home", "away")
    pair = _latest_by(m, ["home", "away"], "p")
    home = _latest_by(m, ["home"], "h")
    away = _latest_by(m, ["away"], "a")
    req = requests.select(F.col("REQUEST_ID").alias("request_id"), F.col("HOME").alias("rh"), F.col("AWAY").alias("ra"))
    j = (
        req.join(pair, (F.col("rh") == F.col("p_home")) & (F.col("ra") == F.col("p_away")), "left")
        .join(home, F.col("rh") == F.col("h_home"), "left")
        .join(away, F.col("ra") == F.col("a_away"), "left")
    )
    rejected = F.col("rh").isNull() | F.col("ra").isNull() | (F.col("rh") == F.col("ra"))
    use_home = F.col("a_key").isNull() | (F.col("h_key").isNotNull() & (F.col("h_key") >= F.col("a_key")))
    fb_gameid = F.when(use_home, F.col("h_gameid")).otherwise(F.col("a_gameid"))
    fb_date = F.when(use_home, F.col("h_date")).otherwise(F.col("a_date"))
    kind = (
        F.when(rejected, "rejected")
        .when(F.col("p_gameid").isNotNull(), "exact")
        .when(F.col("h_gameid").isNotNull() | F.col("a_gameid").isNotNull(), "fallback")
        .otherwise("none")
    )
    return j.select(
        "request_id",
        F.when(rejected, None).otherwise(F.coalesce("p_gameid", fb_gameid)).cast("long").alias("gameid"),
        kind.alias("match_kind"),
        F.when(rejected, None).when(F.col("p_gameid").isNotNull(), F.col("p_date")).otherwise(fb_date).alias("date"),
    )


def heuristic_win_forecast(requests: DataFrame, win_matchups: DataFrame) -> DataFrame:
    """Rule-based home win probability, outcome, confidence and favourite per matchup request."""
    chosen = latest_matchup(requests, win_matchups).select("request_id", "gameid")
    p = heuristic_home_win_probability(win_matchups.columns)
    probs = win_matchups.select(F.col("gameid").alias("__g"), p.alias("home_win_probability"))
    j = chosen.join(probs, F.col("gameid") == F.col("__g"), "left")
    hp = F.col("home_win_probability")
    return j.select(
        "request_id",
        "gameid",
        hp,
        (F.lit(1.0) - hp).alias("away_win_probability"),
        outcome_label(hp).alias("predicted_outcome"),
        confidence_label(hp).alias("confidence"),
        favourite_label(hp).alias("favourite"),
    )


def player_labels(player_dataset: DataFrame) -> DataFrame:
    """Minutes-based confidence and 5-game scoring-form label for every player-game row."""
    m = F.col("min_roll_mean_5") if "min_roll_mean_5" in player_dataset.columns else F.col("min")
    return player_dataset.select(
        "gameid", "playerid", minutes_confidence(m).alias("minutes_confidence"),
        scoring_form(F.col("pts_roll_mean_5")).alias("scoring_form"),
    )


def game_labels(win_matchups: DataFrame) -> DataFrame:
    """The display label of every game: 'AWAY @ HOME | date'."""
    return win_matchups.select(
        "gameid", game_label(F.col("home_team"), F.col("away_team"), F.col("gameid"), F.col("date")).alias("game_label")
    )


def recent_history(player_dataset: DataFrame, n: int = 15) -> DataFrame:
    """Each player's ``n`` most recent games, newest first, with 1-based recency."""
    order = [F.col("date").desc_nulls_last(), F.col("gameid").desc()]
    top = top_n_per_group(player_dataset, ["playerid"], order, n, "recency")
    return top.select(
        "playerid", "gameid", F.col("recency").cast("int"), "date", "team", "min", "pts", "reb", "ast"
    )


def team_directory(win_matchups: DataFrame) -> DataFrame:
    """Every distinct team name seen as a home or away side."""
    sides = win_matchups.select(F.col("home").alias("team")).unionByName(win_matchups.select(F.col("away").alias("team")))
    return sides.filter(F.col("team").isNotNull()).distinct()


# Sizes of the extracts the forecast and projection pages load.
WIN_EXTRACT_ROWS = 3_000
PLAYER_EXTRACT_ROWS = 20_000


def win_serving_extract(win_matchups: DataFrame, n: int = WIN_EXTRACT_ROWS) -> DataFrame:
    """Ids, label, rolling and difference columns of the last ``n`` games by (date, gameid)."""
    keep = ["gameid", "date", "season", "home", "away", "home_win"]
    feats = [c for c in win_matchups.columns if c not in keep and ("_roll_" in c or c.startswith("diff_"))]
    tail = chronological_tail(win_matchups.select(*keep, *feats), n)
    return tail.orderBy(F.col("date").asc_nulls_last(), "gameid")


def player_serving_extract(player_dataset: DataFrame, n: int = PLAYER_EXTRACT_ROWS) -> DataFrame:
    """Ids, targets and rolling columns of the last ``n`` player rows by (date, gameid, playerid)."""
    keep = ["gameid", "date", "player", "team", "position", "min", "pts", "reb", "ast"]
    feats = [c for c in player_dataset.columns if "_roll_" in c]
    tail = chronological_tail(player_dataset.select(*keep, "playerid", *feats), n, keys=("gameid", "playerid"))
    return tail.orderBy(F.col("date").asc_nulls_last(), "gameid", "playerid").select(*keep, *feats)


def most_recent_n(player_dataset: DataFrame, n: int = 200_000) -> DataFrame:
    """The chronologically last ``n`` player rows (by date, gameid, playerid)."""
    return chronological_tail(player_dataset, n, keys=("gameid", "playerid"))
