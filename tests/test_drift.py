"""Season comparisons equal the same comparison in SQL on another engine."""

from __future__ import annotations

import os

import duckdb
import pytest

from boxcast.plans.drift import SEASON_DRIFT_SQL, compare_seasons
from boxcast.plans.masters import team_master
from boxcast.sources.tables import load


def test_distances_of_small_seasons(spark):
    nan = float("nan")
    rows = [(2001, 1.0, None), (2001, 2.0, None), (2002, 1.0, 5), (2002, nan, None), (2003, 9.0, 5), (2003, None, 6), (None, 4.0, 4)]
    got = {(r.season, r.column): tuple(r)[2:] for r in compare_seasons(spark.createDataFrame(rows, "season int, a double, b int"), ["a", "b"]).collect()}
    assert got == {
        (2002, "a"): (2, 1, 1.5, 1.0, 0.5),
        (2003, "a"): (3, 1, pytest.approx(4 / 3), 9.0, 1.0),
        (2002, "b"): (0, 1, None, 5.0, None),
        (2003, "b"): (1, 2, 5.0, 5.5, 0.5),
    }
    assert compare_seasons(spark.createDataFrame(rows[:2], "season int, a double, b int"), ["a"]).count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_distances_equal_sql(spark, data_root, tables):
    master = team_master(load(spark, os.path.join(data_root, tables), "team_box")).select("season", "pts", "fgpct", "stl").toPandas()
    got = compare_seasons(spark.createDataFrame(master), ["pts", "fgpct", "stl"]).toPandas()
    engine = duckdb.connect()
    engine.register("team_master", master)
    for column, found in got.groupby("column"):
        want = engine.sql(SEASON_DRIFT_SQL.format(column=column) + " ORDER BY season").fetchall()
        rows = found.drop(columns="column").sort_values("season").itertuples(index=False)
        assert len(want) == len(found)
        for a, b in zip(rows, want, strict=True):
            assert tuple(a) == pytest.approx(tuple(map(float, b)), abs=1e-9)
