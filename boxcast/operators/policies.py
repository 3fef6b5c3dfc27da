"""Which columns a model may read: leakage control by column name.

History columns carry markers in their names (``_roll_``, ``_exp_``,
``diff_``); same-game results (points, plus-minus, the labels) must never be
model inputs. These rules keep that promise for each model family.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

# Name fragments that mark a column as a same-game result for the win models.
WIN_BLOCKED = ["home_win", "away_win", "winner", "result", "home_pts", "away_pts", "point_spread", "total_points", "plus_minus"]
# Columns the win models never read.
WIN_SKIPPED = {"gameid", "date", "season", "home_win"}
# Name fragments that always allow a column.
HISTORY_ALLOWED = ["_roll_", "_exp_"]

# Score targets, and the per-side statistics whose same-game value leaks a score.
SCORE_TARGETS = ["home_pts", "away_pts", "point_spread", "total_points"]
SCORE_SAME_GAME_SUFFIXES = [
    "pts", "fgm", "fga", "fgpct", "3pm", "3pa", "3ppct", "ftm", "fta", "ftpct", "oreb", "dreb", "reb", "ast",
    "tov", "stl", "blk", "pf", "possessions", "off_rating", "def_rating", "net_rating", "ts_proxy", "win",
]

# Audit of the score table: name parts and endings of statistics that only exist once the game is played.
AUDIT_PARTS = ["opp_pts", "plus_minus"]
AUDIT_ENDINGS = ["_pts", "_reb", "_ast", "_tov", "_stl", "_blk", "_fga", "_fta", "_fgm", "_ftm"]

# Results that the win report's input table leaves out.
REPORT_DROPPED = ["home_win", "home_pts", "away_pts", "home_score", "away_score", "home_plus_minus", "away_plus_minus"]

# Correlation pruning: fragments that drop a non-history column.
PRUNE_BLOCKED = ["win", "result", "home_pts", "away_pts", "point_spread", "total_points", "plus_minus"]


def numeric_names(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def history_features(df: DataFrame) -> list[str]:
    """Numeric columns containing ``_roll_`` or starting with ``diff_``, in table order."""
    return [c for c in numeric_names(df) if "_roll_" in c or c.startswith("diff_")]


def win_feature_status(df: DataFrame) -> list[tuple[str, str]]:
    """(column, 'allowed' | 'blocked') for every numeric column the win models examine."""
    out = []
    for c in numeric_names(df):
        if c in WIN_SKIPPED:
            continue
        if any(m in c for m in HISTORY_ALLOWED) or c.startswith("diff_"):
            out.append((c, "allowed"))
        elif any(b in c for b in WIN_BLOCKED):
            out.append((c, "blocked"))
        else:
            out.append((c, "allowed"))
    return out


def win_features(df: DataFrame) -> list[str]:
    return [c for c, s in win_feature_status(df) if s == "allowed"]


def score_features(df: DataFrame) -> list[str]:
    """Numeric columns the score models may read: history columns, no target or same-game value."""
    out = []
    for c in numeric_names(df):
        if c in {"gameid", "date", "season"} or c in SCORE_TARGETS:
            continue
        if any(m in c for m in HISTORY_ALLOWED):
            out.append(c)
            continue
        if any(t in c for t in SCORE_TARGETS) or "opp_pts" in c or "plus_minus" in c:
            continue
        if any(c.endswith("_" + s) for s in SCORE_SAME_GAME_SUFFIXES):
            continue
        out.append(c)
    return out


def prune_candidates(df: DataFrame) -> list[str]:
    """Features examined by correlation pruning of the win table, in table order."""
    out = []
    for c in numeric_names(df):
        if c in {"gameid", "season", "home_win", "away_win"}:
            continue
        if any(m in c for m in HISTORY_ALLOWED) or c.startswith("diff_"):
            out.append(c)
        elif not any(b in c for b in PRUNE_BLOCKED):
            out.append(c)
    return out


def player_features(df: DataFrame, include_minutes: bool = True) -> list[str]:
    """Numeric ``_roll_`` columns, plus same-game ``min`` unless a strict pre-game set is asked for."""
    feats = [c for c in numeric_names(df) if "_roll_" in c]
    return feats + (["min"] if include_minutes and "min" in df.columns else [])


def generic_features(df: DataFrame, drop: list[str] | None = None, drop_win_names: bool = True) -> list[str]:
    """Numeric columns minus ``drop``, optionally minus any name containing 'win' (any case)."""
    drop = set(drop or [])
    return [c for c in numeric_names(df) if c not in drop and not (drop_win_names and "win" in c.lower())]


def score_column_status(columns: list[str]) -> list[tuple[str, str]]:
    """(column, 'target' | 'suspicious' | 'clean') for every column of a score table, by name alone."""

    def status(c: str) -> str:
        if c in SCORE_TARGETS:
            return "target"
        return "suspicious" if any(p in c for p in AUDIT_PARTS) or c.endswith(tuple(AUDIT_ENDINGS)) else "clean"

    return [(c, status(c)) for c in columns]


def report_features(df: DataFrame) -> list[str]:
    """Numeric columns without the game's results; ids, season and the away label stay."""
    return generic_features(df, REPORT_DROPPED, drop_win_names=False)
