"""Basketball efficiency measures as column expressions.

Possessions use the common estimate fga + 0.44 * fta - oreb + tov; ratings
are points per 100 possessions. A zero divisor gives NULL instead of an
error or infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FREE_THROW_WEIGHT = 0.44


def _c(x):
    return F.col(x) if isinstance(x, str) else x


def safe_divide(a: Column, b: Column) -> Column:
    """a / b, NULL when b is 0 or NULL."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def possessions(fga="fga", fta="fta", oreb="oreb", tov="tov") -> Column:
    return _c(fga).cast("double") + F.lit(FREE_THROW_WEIGHT) * _c(fta) - _c(oreb) + _c(tov)


def rating(points, poss) -> Column:
    """Points per 100 possessions."""
    return safe_divide(_c(points), _c(poss)) * F.lit(100.0)


def true_shooting_proxy(pts="pts", fga="fga", fta="fta") -> Column:
    return safe_divide(_c(pts), F.lit(2.0) * (_c(fga) + F.lit(FREE_THROW_WEIGHT) * _c(fta)))


def effective_fg_pct(fgm="fgm", fg3m="3pm", fga="fga") -> Column:
    return safe_divide(_c(fgm) + F.lit(0.5) * _c(fg3m), _c(fga))
