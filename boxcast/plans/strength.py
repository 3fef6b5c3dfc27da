"""Team strength per season from point margins: a ridge regression over all games at once.

Games are first added up per pairing, so each step of the solver reads one row
for every two teams that met. The unknowns, one number per team and season,
are model parameters and live on the driver, as those of Spark's own linear
models do; everything that grows with the games stays distributed.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxcast.plans import catalog

#: Weight of the squared ratings against the squared errors of the games.
PENALTY = 10.0
#: The solver ends once no unknown would move by more points than this.
TOLERANCE = 1e-10
MOST_STEPS = 2000


def _pair_sums(pairs: DataFrame, x: np.ndarray) -> np.ndarray:
    """For each unknown, the signed sum of the expected margins of its games, given the values ``x``."""
    size, shared = len(x), pairs.sparkSession.sparkContext.broadcast(x)

    def sums(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        values, total = shared.value, np.zeros(size)
        for part in parts:
            home, away, season = part["home_at"].to_numpy(), part["away_at"].to_numpy(), part["season_at"].to_numpy()
            expected = part["games"].to_numpy() * (values[season] + values[home] - values[away])
            for at, signed in ((home, expected), (away, -expected), (season, expected)):
                total += np.bincount(at, signed, size)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"at": used, "total": total[used]})

    found = pairs.mapInPandas(sums, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).toPandas()
    shared.unpersist()
    return np.bincount(found["at"].astype(np.int64), found["total"], size)


def _solve(pairs: DataFrame, wanted: np.ndarray, games: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Conjugate gradients, each unknown scaled by its number of games."""
    x, left, scale = np.zeros(len(wanted)), wanted.astype(float), games + penalty
    step = scaled = left / scale
    for _ in range(MOST_STEPS):
        if np.abs(scaled).max(initial=0.0) <= TOLERANCE:
            return x
        image = _pair_sums(pairs, step) + penalty * step
        size = left @ scaled
        length = size / (step @ image)
        x, left = x + length * step, left - length * image
        scaled = left / scale
        step = scaled + (left @ scaled) / size * step
    raise RuntimeError(f"team ratings did not settle within {MOST_STEPS} steps")


def rate_teams(games: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Rating of every team in every season, with the season's home advantage.

    ``games`` has season, home, away, home_pts and away_pts, none of them null.
    The expected margin of a game is the home advantage plus the home team's
    rating minus the away team's. Ratings and home advantage minimise the
    squared errors of the margins plus ``penalty`` times the squared ratings,
    which has one solution even where some teams never meet. Seasons don't
    influence each other. Other columns are ignored; no games give no rows.
    """
    spark = games.sparkSession
    margin = (F.col("home_pts") - F.col("away_pts")).cast("double")
    met = games.groupBy("season", "home", "away").agg(F.count("*").alias("games"), F.sum(margin).alias("margin"))
    side = lambda team, sign: met.select("season", F.col(team).alias("team"), "games", (sign * F.col("margin")).alias("margin"))
    sides = side("home", 1).unionByName(side("away", -1))
    teams = sides.groupBy("season", "team").agg(F.sum("games").alias("games"), F.sum("margin").alias("margin")).toPandas()
    seasons = met.groupBy("season").agg(F.sum("games").alias("games"), F.sum("margin").alias("margin")).toPandas()
    schema = games.select("season", F.col("home").alias("team")).schema
    output = f"season {schema['season'].dataType.simpleString()}, team string, games long, mean_margin double, rating double, home_advantage double"
    if teams.empty:
        return spark.createDataFrame([], output)

    # Unknowns: the ratings first, then one home advantage per season.
    season_at = {s: len(teams) + i for i, s in enumerate(seasons["season"])}
    teams["at"], teams["season_at"] = range(len(teams)), teams["season"].map(season_at)
    places = spark.createDataFrame(teams[["season", "team", "at", "season_at"]])
    pairs = (
        met.join(places.select("season", F.col("team").alias("home"), F.col("at").alias("home_at"), "season_at"), ["season", "home"])
        .join(places.select("season", F.col("team").alias("away"), F.col("at").alias("away_at")), ["season", "away"])
        .select("home_at", "away_at", "season_at", "games")
        .persist()
    )
    both = pd.concat([teams, seasons])
    x = _solve(pairs, both["margin"].to_numpy(), both["games"].to_numpy(), np.repeat([penalty, 0.0], [len(teams), len(seasons)]))
    pairs.unpersist()
    teams["mean_margin"] = teams["margin"] / teams["games"]
    teams["rating"], teams["home_advantage"] = x[: len(teams)], x[teams["season_at"]]
    return spark.createDataFrame(teams[["season", "team", "games", "mean_margin", "rating", "home_advantage"]], output)


def team_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every team's strength in each season, corrected for its opponents and for playing at home."""
    return rate_teams(catalog.games(spark, folder))
