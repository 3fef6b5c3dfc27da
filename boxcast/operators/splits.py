"""Time-aware train/test splits and deterministic sampling."""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxcast.operators.windows import time_bucket, time_order, with_running_number

# Default date cutoff between training and test games.
DEFAULT_SPLIT_DATE = "2019-01-01"


class EmptySplitError(ValueError):
    """A split left the train or test side empty."""


def _require_both(df: DataFrame, split_col: str = "split") -> None:
    counts = df.agg(
        F.count_if(F.col(split_col) == "train").alias("train"), F.count_if(F.col(split_col) == "test").alias("test")
    ).first()
    if not counts["train"] or not counts["test"]:
        raise EmptySplitError(f"empty split: {counts['train']} train rows, {counts['test']} test rows")


def date_split(df: DataFrame, split_date: str = DEFAULT_SPLIT_DATE, date_col: str = "date", check: bool = True) -> DataFrame:
    """'train' before the cutoff, 'test' on or after it; rows without a date are dropped."""
    cut = F.lit(split_date).cast("date")
    out = df.filter(F.col(date_col).isNotNull()).withColumn(
        "split", F.when(F.col(date_col) < cut, "train").otherwise("test")
    )
    if check:
        _require_both(out)
    return out


def day_bucket(date_col: str, key: str) -> Column:
    """Days since 1970; rows without a date follow, by ranges of their first, whole-number, ``key``."""
    return time_bucket(F.datediff(F.col(date_col), F.lit("1970-01-01").cast("date")), key)


def chronological_position(
    df: DataFrame, out: str = "__pos", date_col: str = "date", tiebreak: Sequence[str] = ("gameid",)
) -> DataFrame:
    """1-based global position by date (missing last) then tiebreak, without a single-partition sort.

    Rows are counted per day, the counts prefix-summed in a small table and
    added to a per-day row number (see :mod:`boxcast.operators.windows`).
    Undated rows are counted per range of their first, whole-number, key.
    """
    return with_running_number(df, [], out, date_col=date_col, tiebreak=tiebreak, bucket=day_bucket(date_col, tiebreak[0]))


def mark_earliest(
    df: DataFrame, n: int, out: str, date_col: str = "date", tiebreak: Sequence[str] = ("gameid",)
) -> DataFrame:
    """Add the boolean ``out``: whether a row is among the first ``n`` by date (missing last) then tiebreak.

    Rows are counted per day. All days but the one that holds the ``n``-th row
    lie wholly on one side, so only that day's rows are shuffled and sorted.
    """
    day = day_bucket(date_col, tiebreak[0])
    days = df.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    upto = days.withColumn("upto", F.sum("rows").over(Window.orderBy("day")))
    cut = upto.filter(F.col("upto") > n).orderBy("day").first()
    if cut is None:
        return df.withColumn(out, F.lit(True))
    whole = df.filter(day != cut["day"]).withColumn(out, day < cut["day"])
    place = F.row_number().over(Window.orderBy(*time_order(date_col, tiebreak)))
    return whole.union(df.filter(day == cut["day"]).withColumn(out, place <= n - cut["upto"] + cut["rows"]))


def fraction_split(
    df: DataFrame, test_size: float = 0.2, date_col: str = "date", tiebreak: Sequence[str] = ("gameid",)
) -> DataFrame:
    """The first floor(n * (1 - test_size)) rows in time order train, the rest test."""
    n = df.count()
    n_train = int(n * (1 - test_size))
    marked = mark_earliest(df, n_train, "__early", date_col, tiebreak)
    return marked.withColumn("split", F.when(F.col("__early"), "train").otherwise("test")).drop("__early")


def season_holdout(df: DataFrame, test_season: int = 2021, season_col: str = "season", check: bool = True) -> DataFrame:
    """One season tests; every other row, later and unknown seasons included, trains."""
    out = df.withColumn("split", F.when(F.col(season_col) == test_season, "test").otherwise("train"))
    if check:
        _require_both(out)
    return out


def walk_forward_seasons(df: DataFrame, min_train_seasons: int = 3, season_col: str = "season") -> list[int]:
    """The seasons that walk-forward folds test on: all after the first ``min_train_seasons``."""
    seasons = sorted(int(r[0]) for r in df.select(season_col).filter(F.col(season_col).isNotNull()).distinct().collect())
    if len(seasons) < min_train_seasons + 1:
        raise EmptySplitError(f"need at least {min_train_seasons + 1} seasons, found {len(seasons)}")
    return seasons[min_train_seasons:]


def walk_forward_folds(df: DataFrame, min_train_seasons: int = 3, season_col: str = "season") -> DataFrame:
    """Expanding folds: each season after the first ``min_train_seasons`` tests on all earlier ones.

    The distinct seasons (a handful of values) are read on the driver; each
    row is then expanded to the folds it belongs to, with no join.
    """
    tests = walk_forward_seasons(df, min_train_seasons, season_col)
    out = df.filter(F.col(season_col).isNotNull()).withColumn("test_season", F.explode(F.array(*[F.lit(s) for s in tests])))
    out = out.filter(F.col(season_col) <= F.col("test_season"))
    return out.withColumn("role", F.when(F.col(season_col) < F.col("test_season"), "train").otherwise("test"))


# Rows that a sample's last slice may sort.
LAST_SLICE_ROWS = 10_000


def sample_n(df: DataFrame, n: int, seed: int = 42, key: Sequence[str] = ("gameid",)) -> DataFrame:
    """Exactly min(n, rows) rows, none taken twice: those with the lowest seeded hash of the key.

    Deterministic for a given input and seed, independent of partitioning.
    Rows are counted by slices of the hash; all slices that fit are taken
    whole, and only the one that doesn't, narrowed to a few rows, is sorted.
    """
    hashed = df.withColumn("__h", F.xxhash64(F.lit(seed), *[F.col(k) for k in key]))
    last, left, bits = F.lit(True), n, 0
    while bits < 60:
        bits += 12
        part = F.shiftright("__h", 64 - bits)
        for number, rows in sorted(hashed.filter(last).groupBy(part).count().collect()):
            if rows > left:
                break
            left -= rows
        else:
            return df
        last = part == number
        if rows <= LAST_SLICE_ROWS:
            break
    return hashed.filter(part < number).union(hashed.filter(last).orderBy("__h", *key).limit(left)).drop("__h")
