"""Which statistics have moved away from the seasons that models learnt from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxcast.operators.policies import numeric_names
from boxcast.plans import catalog

#: Ranges into which a statistic's values are split, so that no task sorts all of them.
RANGES = 64


def compare_seasons(rows: DataFrame, columns: list[str], season: str = "season") -> DataFrame:
    """Each season's values of each column against those of all earlier seasons together.

    ``distance`` is the largest gap between the two sides' cumulative shares
    (the two-sample Kolmogorov-Smirnov statistic), computed exactly: equal
    values are counted first, then running counts within ranges of values are
    lifted by the totals of the ranges below. Null and NaN values are left out.
    A side without values has a null mean and makes the distance null. The
    earliest season has nothing to be compared with and gives no rows, and rows
    without a season don't count.
    """
    spark = rows.sparkSession
    # One short row per season.
    seasons = sorted(r[0] for r in rows.select(season).distinct().collect() if r[0] is not None)
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("double").alias("value")) for c in columns]))
    counted = (
        rows.filter(F.col(season).isNotNull()).select(F.col(season).alias("season"), cells.alias("cell")).select("season", "cell.*")
        .filter("value IS NOT NULL AND NOT isnan(value)")
        .groupBy("season", "column", "value").agg(F.count("*").alias("n"))
    )
    judged = F.explode(F.filter(F.array(*[F.lit(s) for s in seasons[1:]]).cast("array<int>"), lambda s: s >= F.col("season")))
    own, earlier = F.col("from") == F.col("season"), F.col("from") < F.col("season")
    sides = (
        counted.select(F.col("season").alias("from"), judged.alias("season"), "column", "value", "n") if len(seasons) > 1
        else counted.select(F.col("season").alias("from"), "season", "column", "value", "n").limit(0)
    ).groupBy("season", "column", "value").agg(
        F.sum(F.when(own, F.col("n")).otherwise(0)).alias("own"), F.sum(F.when(earlier, F.col("n")).otherwise(0)).alias("earlier")
    )
    # One row per column.
    edges = counted.groupBy("column").agg(F.percentile_approx("value", [i / RANGES for i in range(1, RANGES)], 1000).alias("edges"))
    ranged = sides.join(F.broadcast(edges), "column").withColumn("range", F.size(F.filter("edges", lambda e: e < F.col("value")))).drop("edges")

    totals = ranged.groupBy("season", "column", "range").agg(
        *[F.sum(s).alias(f"{s}_here") for s in ("own", "earlier")],
        *[F.sum(F.when(F.col(s) > 0, F.col(s) * F.col("value"))).alias(f"{s}_sum") for s in ("own", "earlier")],
    )
    whole = Window.partitionBy("season", "column")
    below = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        "season", "column", "range",
        *[F.coalesce(F.sum(f"{s}_here").over(below), F.lit(0)).alias(f"{s}_below") for s in ("own", "earlier")],
        *[F.sum(f"{s}_here").over(whole).alias(f"{s}_rows") for s in ("own", "earlier")],
        *[F.sum(f"{s}_sum").over(whole).alias(f"{s}_sum") for s in ("own", "earlier")],
    )
    so_far = Window.partitionBy("season", "column", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = lambda s: F.try_divide(F.col(f"{s}_below") + F.col(f"{s}_so_far"), F.col(f"{s}_rows"))
    found = (
        ranged.withColumns({f"{s}_so_far": F.sum(s).over(so_far) for s in ("own", "earlier")})
        .join(totals, ["season", "column", "range"])
        .groupBy("season", "column")
        .agg(
            *[F.first(f"{s}_{what}").alias(f"{s}_{what}") for s in ("own", "earlier") for what in ("rows", "sum")],
            F.max(F.abs(share("own") - share("earlier"))).alias("distance"),
        )
    )
    every = spark.createDataFrame([(s, c) for s in seasons[1:] for c in columns], "season int, column string")
    return every.join(found, ["season", "column"], "left").select(
        "season", "column",
        F.coalesce("earlier_rows", F.lit(0)).alias("earlier_rows"), F.coalesce("own_rows", F.lit(0)).alias("season_rows"),
        F.try_divide("earlier_sum", "earlier_rows").alias("earlier_mean"), F.try_divide("own_sum", "own_rows").alias("season_mean"),
        "distance",
    )


def season_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far every team statistic of a season lies from the seasons before it."""
    master = catalog.team_master(spark, folder)
    return compare_seasons(master, [c for c in numeric_names(master) if c not in ("gameid", "season")])


# The same comparison in standard SQL over the team master table, for one statistic: {column}.
SEASON_DRIFT_SQL = """
WITH v AS (SELECT season, CAST("{column}" AS DOUBLE) AS x FROM team_master WHERE "{column}" IS NOT NULL),
s AS (SELECT DISTINCT season FROM team_master WHERE season > (SELECT min(season) FROM team_master)),
n AS (SELECT s.season, v.x, count(*) FILTER (v.season = s.season) AS own, count(*) FILTER (v.season < s.season) AS earlier
      FROM s JOIN v ON v.season <= s.season GROUP BY ALL),
c AS (SELECT season, x, own, earlier, sum(own) OVER (PARTITION BY season ORDER BY x) AS own_upto, sum(own) OVER (PARTITION BY season) AS own_all,
             sum(earlier) OVER (PARTITION BY season ORDER BY x) AS earlier_upto, sum(earlier) OVER (PARTITION BY season) AS earlier_all FROM n)
SELECT season, CAST(any_value(earlier_all) AS BIGINT) AS earlier_rows, CAST(any_value(own_all) AS BIGINT) AS season_rows,
       sum(x * earlier) / any_value(earlier_all) AS earlier_mean, sum(x * own) / any_value(own_all) AS season_mean,
       max(abs(own_upto / own_all - earlier_upto / earlier_all)) AS distance
FROM c GROUP BY season
"""
