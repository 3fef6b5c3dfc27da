"""Cleaning jobs against their SQL statements run in DuckDB, on the small and the odd table sets."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from boxcast.plans import masters
from boxcast.sources.tables import load


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple(
            None if v is None or (isinstance(v, float) and math.isnan(v)) else (round(v, 9) if isinstance(v, float) else str(v) if not isinstance(v, (int, str)) else v)
            for v in r
        ))
    return sorted(out, key=repr)


def _duck(folder, sql):
    con = duckdb.connect()
    for t in ("team_box", "player_box", "player_bio"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_team_master(spark, data_root, which):
    folder = os.path.join(data_root, which)
    got = masters.team_master(load(spark, folder, "team_box")).collect()
    want = _duck(folder, masters.TEAM_MASTER_SQL)
    assert _norm(got) == _norm(want)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_player_master(spark, data_root, which):
    folder = os.path.join(data_root, which)
    got = masters.player_master(load(spark, folder, "player_box"), load(spark, folder, "player_bio")).collect()
    want = _duck(folder, masters.PLAYER_MASTER_SQL)
    assert _norm(got) == _norm(want)
