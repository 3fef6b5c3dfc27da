"""Display labels and the rule-based win probability used by the forecast pages."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from boxcast.functions.parsing import finite_or_null

# Columns whose sum drives the rule-based home win score (the away margin is added too).
HEURISTIC_TERMS = [
    "diff_win_roll_mean_5",
    "diff_plus_minus_roll_mean_5",
    "diff_plus_minus_roll_mean_10",
    "home_win_roll_mean_5",
    "home_plus_minus_roll_mean_5",
    "away_plus_minus_roll_mean_5",
]
HEURISTIC_SCALE = 0.05
PROBABILITY_FLOOR, PROBABILITY_CEILING = 0.05, 0.95


def heuristic_home_win_probability(available: Sequence[str]) -> Column:
    """Sigmoid of 0.05 x the sum of the non-null heuristic terms, blended with the recent win rate.

    Terms missing from the table count as NULL. When ``home_win_roll_mean_5``
    is known the probability is averaged with it; the result is clipped to
    [0.05, 0.95].
    """
    terms = [F.coalesce(F.col(t).cast("double"), F.lit(0.0)) for t in HEURISTIC_TERMS if t in available]
    score = F.lit(HEURISTIC_SCALE) * (sum(terms[1:], terms[0]) if terms else F.lit(0.0))
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-score))
    if "home_win_roll_mean_5" in available:
        recent = F.col("home_win_roll_mean_5").cast("double")
        p = F.when(recent.isNotNull(), (p + recent) / 2).otherwise(p)
    return F.least(F.greatest(p, F.lit(PROBABILITY_FLOOR)), F.lit(PROBABILITY_CEILING))


def outcome_label(p: Column) -> Column:
    return F.when(p.isNull(), None).when(p >= 0.5, "Home Win").otherwise("Away Win")


def confidence_label(p: Column) -> Column:
    return (
        F.when(p.isNull(), None)
        .when((p >= 0.7) | (p <= 0.3), "High")
        .when((p >= 0.6) | (p <= 0.4), "Moderate")
        .otherwise("Low")
    )


def favourite_label(p: Column) -> Column:
    return F.when(p.isNull(), None).when(p >= 0.6, "home").when(p <= 0.4, "away").otherwise("close")


def minutes_confidence(m: Column) -> Column:
    """High at 28+ expected minutes, Moderate at 18+, else Low; Unknown when missing."""
    m = finite_or_null(m.cast("double"))
    return F.when(m.isNull(), "Unknown").when(m >= 28, "High").when(m >= 18, "Moderate").otherwise("Low")


def scoring_form(f: Column) -> Column:
    """high at 20+ points, moderate at 12+, else low; Unavailable when missing."""
    f = finite_or_null(f.cast("double"))
    return F.when(f.isNull(), "Unavailable").when(f >= 20, "high").when(f >= 12, "moderate").otherwise("low")


def game_label(home_team: Column, away_team: Column, gameid: Column, date: Column) -> Column:
    """'AWAY @ HOME | yyyy-MM-dd', or 'Game <id>' without both names; no date part when unknown."""
    head = F.when(
        home_team.isNotNull() & away_team.isNotNull(), F.concat(away_team, F.lit(" @ "), home_team)
    ).otherwise(F.concat(F.lit("Game "), gameid.cast("string")))
    return F.when(date.isNotNull(), F.concat(head, F.lit(" | "), F.date_format(date, "yyyy-MM-dd"))).otherwise(head)
