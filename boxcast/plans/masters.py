"""Ingest: raw box scores into cleaned team-game and player-game master tables."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxcast.functions.parsing import parse_game_date, parse_minutes
from boxcast.operators.joins import broadcast_if_small, deal_rows
from boxcast.sources.tables import write_table

# Raw three-point column names and their names in the master tables.
THREE_POINT_RENAMES = {"fg3m": "3pm", "fg3a": "3pa", "fg3pct": "3ppct"}

# Biographical columns after header cleaning, and their names in player_master.
BIO_RENAMES = {
    "playername": "player",
    "from": "career_start_year",
    "to": "career_end_year",
    "pos": "position",
    "ht": "height",
    "wt": "weight",
    "birthdate": "birth_date",
    "colleges": "college",
}

TEAM_MASTER_COLUMNS = [
    "gameid", "date", "season", "team", "home", "away", "win", "min", "pts", "fgm", "fga", "fgpct",
    "3pm", "3pa", "3ppct", "ftm", "fta", "ftpct", "oreb", "dreb", "reb", "ast", "tov", "stl", "blk",
    "pf", "plus_minus",
]

BOX_STATS = [
    "pts", "fgm", "fga", "fgpct", "3pm", "3pa", "3ppct", "ftm", "fta", "ftpct", "oreb", "dreb", "reb",
    "ast", "tov", "stl", "blk", "pf", "plus_minus",
]

BIO_COLUMNS = ["career_start_year", "career_end_year", "position", "height", "weight", "birth_date", "college"]

PLAYER_MASTER_COLUMNS = (
    ["gameid", "playerid", "date", "player", "team", "home", "away", "min"]
    + BOX_STATS
    + BIO_COLUMNS
)


def clean_header(name: str) -> str:
    """Trim and lower-case a header; '%' becomes 'pct' and '+/-' becomes 'plus_minus'."""
    return name.strip().lower().replace("%", "pct").replace("+/-", "plus_minus")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Apply :func:`clean_header` to every column and the three-point renames."""
    names = [THREE_POINT_RENAMES.get(clean_header(c), clean_header(c)) for c in df.columns]
    return df.toDF(*names)


def clean_box_scores(df: DataFrame) -> DataFrame:
    """Normalised headers, parsed dates and numeric minutes."""
    df = normalize_columns(df)
    return df.withColumns({"date": parse_game_date("date"), "min": parse_minutes("min")})


def team_master(team_box: DataFrame) -> DataFrame:
    """One row per distinct cleaned team-game row.

    Exact repeats collapse; late corrections that differ in any value stay,
    as do rows whose date could not be parsed. Text is kept as sent, so a team
    name with a trailing blank remains a different name.
    """
    return clean_box_scores(team_box).select(*[F.col(f"`{c}`") for c in TEAM_MASTER_COLUMNS]).distinct()


def clean_bio(player_bio: DataFrame) -> DataFrame:
    bio = player_bio.toDF(*[clean_header(c) for c in player_bio.columns])
    return bio.withColumnsRenamed(BIO_RENAMES).select("player", *BIO_COLUMNS)


def player_master(
    player_box: DataFrame, player_bio: DataFrame, bio_broadcast_rows: int = 2_000_000, columns: Sequence[str] = PLAYER_MASTER_COLUMNS
) -> DataFrame:
    """Player-game rows with biographical fields attached by exact name.

    Every bio record with the same name is attached (namesakes multiply
    rows); a NULL name matches nothing. The bio table is one row per player
    record, so it is broadcast when its row count is under the bound and
    shuffled otherwise. Exact repeats are removed from both tables before the
    join, which then gives none: repeated records would multiply every game
    of the name, only to be dropped again. Rows are dealt by player, which the
    windows over a player's games need anyway.

    With fewer ``columns`` the rows stay the same ones, but a 64-bit hash
    stands for all values that aren't asked for when repeats are removed, so
    that these values aren't shuffled.
    """
    box = PLAYER_MASTER_COLUMNS[:-len(BIO_COLUMNS)]
    others = [F.col(f"`{c}`") for c in box if c not in {*columns, "playerid", "player"}]
    # The hash skips nulls, so it also takes in where they are.
    digest = [F.xxhash64(*others, *[c.isNull() for c in others]).alias("__others")] if others else []
    players = clean_box_scores(player_box).select(*[F.col(f"`{c}`") for c in box if c in {*columns, "playerid", "player"}], *digest)
    players = deal_rows(players, "playerid").distinct()
    bio = broadcast_if_small(clean_bio(player_bio).distinct(), bio_broadcast_rows)
    return players.join(bio, "player", "left").select(*[F.col(f"`{c}`") for c in PLAYER_MASTER_COLUMNS if c in columns])


def write_master(df: DataFrame, path: str) -> DataFrame:
    """Write a master table, replacing earlier output, and return it re-read."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path) if path.endswith(".parquet") else df


# The team master in standard SQL over the raw ``team_box`` table: the same
# parsing rules as the Spark job, then exact-duplicate removal. Used to check
# the job against an independent engine.
_DATE_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') "
    "THEN CAST(try_strptime(substr({c}, 1, 10), '%Y-%m-%d') AS DATE) END"
)
_MINUTES_SQL = (
    "CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
    "THEN CAST(trim({c}) AS DOUBLE) ELSE 0.0 END"
)
_STATS_SQL = (
    "pts, fgm, fga, fgpct, fg3m AS \"3pm\", fg3a AS \"3pa\", fg3pct AS \"3ppct\", ftm, fta, ftpct, "
    "oreb, dreb, reb, ast, tov, stl, blk, pf, plus_minus"
)
TEAM_MASTER_SQL = (
    "SELECT DISTINCT gameid, " + _DATE_SQL.format(c="date") + " AS date, season, team, home, away, win, "
    + _MINUTES_SQL.format(c="min") + " AS min, " + _STATS_SQL + " FROM team_box"
)

# The player master in standard SQL over the raw ``player_box`` and ``player_bio``
# tables: parsed rows left-joined to every bio record of the same exact name.
PLAYER_MASTER_SQL = (
    "SELECT DISTINCT p.gameid, p.playerid, " + _DATE_SQL.format(c="p.date") + " AS date, p.player, p.team, "
    "p.home, p.away, " + _MINUTES_SQL.format(c="p.min") + " AS min, "
    + ", ".join("p." + s.strip() for s in _STATS_SQL.split(","))
    + ", b.\"From\" AS career_start_year, b.\"To\" AS career_end_year, b.Pos AS position, b.Ht AS height, "
    "b.Wt AS weight, b.BirthDate AS birth_date, b.Colleges AS college "
    "FROM player_box p LEFT JOIN player_bio b ON p.player = b.PlayerName"
)
