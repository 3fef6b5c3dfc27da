"""Join helpers: size-checked broadcasts, partitions of bounded size and pairing the two sides of a game."""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The count runs once on what is expected to be a small dimension table; a
    table that grew beyond the bound is left to a shuffle join instead of
    being shipped to every executor.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def deal_rows(df: DataFrame, *keys: str, rows_per_task: int = 300_000) -> DataFrame:
    """``df`` dealt by ``keys`` to as many tasks as its rows need, at least one per core.

    A fixed number of partitions gives each task ever more rows as tables grow,
    until its sorts and aggregations no longer fit in memory and spill again and again.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / rows_per_task))
    return df.repartition(tasks, *keys)


def pair_sides(
    df: DataFrame,
    id_cols: Sequence[str] = ("gameid", "date", "season", "home", "away"),
    side_col: str = "team",
    complete_only: bool = True,
) -> DataFrame:
    """One row per game: the home row's columns prefixed home_, the away row's away_.

    A row is the home side when ``team = home`` and the away side when
    ``team = away``; the two rows must agree on the id columns (a missing date
    agrees with a missing date). With ``complete_only`` only games with exactly
    two rows are paired. A game with more than one home or away row is left out
    instead of multiplying rows. The home row takes over the columns of the row
    after it in a window over the game, so wide rows are shuffled and sorted once.
    """
    ids = list(id_cols)
    others = [c for c in df.columns if c not in ids]
    is_home = F.coalesce(F.col(side_col) == F.col("home"), F.lit(False))
    is_away = F.coalesce(F.col(side_col) == F.col("away"), F.lit(False))
    sides = Window.partitionBy(*(["gameid"] if complete_only else ids)).orderBy(is_home.desc(), is_away.desc())
    whole = sides.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    both = df.select(
        *[F.col(f"`{c}`") for c in ids],
        *[F.col(f"`{c}`").alias(f"home_{c}") for c in others],
        *[F.lead(F.col(f"`{c}`")).over(sides).alias(f"away_{c}") for c in others],
        *[F.lead(F.col(f"`{c}`")).over(sides).alias(f"__next_{c}") for c in ids],
        F.count(F.lit(1)).over(whole).alias("__rows"),
        F.count_if(is_home).over(whole).alias("__h"),
        F.count_if(is_away).over(whole).alias("__a"),
        (is_home & ~is_away).alias("__first"),
    )
    clean = F.col("__first") & (F.col("__h") == 1) & (F.col("__a") == 1)
    if complete_only:
        clean &= F.col("__rows") == 2
    for c in ids:
        clean &= F.col(f"`{c}`").eqNullSafe(F.col(f"`__next_{c}`"))
    return both.filter(clean).select(*[F.col(f"`{c}`") for c in ids], *[F.col(f"`{side}_{c}`") for side in ("home", "away") for c in others])
