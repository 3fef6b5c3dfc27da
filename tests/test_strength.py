"""Team ratings equal the closed-form solution of their ridge regression."""

from __future__ import annotations

import numpy as np
import pytest

from boxcast.plans.strength import rate_teams

SCHEMA = "season int, home string, away string, home_pts long, away_pts long"


def closed_form(games: list[tuple], penalty: float = 10.0) -> dict:
    found = {}
    for season in {g[0] for g in games}:
        own = [g for g in games if g[0] == season]
        teams = sorted({t for g in own for t in g[1:3]})
        x = np.zeros((len(own), len(teams) + 1))
        for row, (_, home, away, _, _) in zip(x, own, strict=True):
            row[teams.index(home)], row[teams.index(away)], row[-1] = 1, -1, 1
        y = np.array([g[3] - g[4] for g in own])
        solved = np.linalg.solve(x.T @ x + np.diag([penalty] * len(teams) + [0]), x.T @ y)
        found |= {(season, t): (r, solved[-1]) for t, r in zip(teams, solved, strict=False)}
    return found


def test_ratings_equal_the_closed_form(spark):
    draw = np.random.default_rng(1)
    # "A" plays in most games; "X" and "Y" meet nobody else; one name differs from another only by a blank.
    games = [(2020, "A", f"T{i % 7}", int(90 + draw.integers(30)), 95) for i in range(200)]
    games += [(2020 + i % 2, f"T{i % 5}", f"T{i % 5 + 1 + i % 3}", int(draw.integers(80, 120)), int(draw.integers(80, 120))) for i in range(60)]
    games += [(2021, "X", "Y", 150, 80), (2021, "T1", "T1 ", 90, 100), (2022, "X", "Y", 100, 100)]
    got = {(r.season, r.team): r for r in rate_teams(spark.createDataFrame(games, SCHEMA)).collect()}
    want = closed_form(games)
    assert set(got) == set(want)
    for key, (rating, advantage) in want.items():
        assert got[key].rating == pytest.approx(rating, abs=1e-7) and got[key].home_advantage == pytest.approx(advantage, abs=1e-7)
    for season in (2020, 2021, 2022):
        assert sum(r.rating for k, r in got.items() if k[0] == season) == pytest.approx(0, abs=1e-7)
    assert (got[2021, "X"].games, got[2021, "X"].mean_margin, got[2021, "Y"].mean_margin) == (1, 70.0, -70.0)


def test_no_games_give_no_ratings(spark):
    assert rate_teams(spark.createDataFrame([], SCHEMA)).count() == 0
