"""Team and player history features, built from earlier games only.

Team features follow a fixed sequence: possessions, rest (days since the
previous game and back-to-back flag), the opponent's points and possessions
from the same game, efficiency ratings, then 3- and 5-game rolling means and
sample deviations of the previous games, and a per-season game counter. Rest
is computed before the opponent pairing, so a game with only one side counts
for rest but, having no opponent, not for form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxcast.functions.parsing import null_non_finite
from boxcast.functions.ratings import effective_fg_pct, possessions, rating, safe_divide, true_shooting_proxy
from boxcast.operators.windows import (
    rolling_columns,
    time_order,
    with_history_windows,
    with_running_means,
)

# Team statistics that get rolling windows, in output order.
TEAM_ROLLING_STATS = [
    "pts", "reb", "ast", "tov", "stl", "blk", "possessions", "off_rating", "def_rating", "net_rating",
    "ts_proxy", "days_since_last_game", "back_to_back",
]
TEAM_WINDOWS = (3, 5)

# Statistics averaged over a team's whole earlier history.
HISTORY_MEAN_STATS = ["pts", "reb", "ast", "tov", "stl", "blk", "plus_minus"]

# Player statistics with lagged form, and their windows.
PLAYER_ROLLING_STATS = ["pts", "reb", "ast", "min"]
PLAYER_WINDOWS = (3, 5, 10)

# Days of rest assumed before a team's first known game.
DEFAULT_REST_DAYS = 7


def add_rest_features(df: DataFrame, entity: str = "team") -> DataFrame:
    """days_since_last_game (7 when unknown) and back_to_back (1 only for a 1-day gap)."""

    def build(w):
        gap = F.datediff(F.col("date"), F.lag("date", 1).over(w))
        return {
            "days_since_last_game": F.coalesce(gap, F.lit(DEFAULT_REST_DAYS)),
            "back_to_back": F.coalesce((gap == 1).cast("int"), F.lit(0)),
        }

    return with_history_windows(df, entity, build, reach=1, reads=["date"])


def add_opponent_stats(df: DataFrame, extra: dict[str, str] | None = None) -> DataFrame:
    """Attach the other side's team, points and possessions from the same game.

    Every row is paired with each row of the same game that has a different
    team (the semantics of an inner self-join on gameid): a one-sided game
    disappears and a game with three teams yields six rows. It runs as one
    window over gameid (a game has two or three rows) instead of a self-join,
    so the input is computed and shuffled once and no team can skew it.
    ``extra`` maps further opponent columns to their source columns.
    """
    fields = {"opp_team": "team", "opp_pts": "pts", "opp_possessions": "possessions", **(extra or {})}
    same_game = F.collect_list(F.struct(*[F.col(src).alias(out) for out, src in fields.items()])).over(
        Window.partitionBy("gameid")
    )
    paired = (
        df.withColumn("__game", same_game)
        .withColumn("__opp", F.explode("__game"))
        .filter(F.col("team") != F.col("__opp.opp_team"))
    )
    return paired.select(*[F.col(f"`{c}`") for c in df.columns], *[F.col(f"__opp.{out}").alias(out) for out in fields])


def add_ratings(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "off_rating": rating("pts", "possessions"),
            "def_rating": rating("opp_pts", "opp_possessions"),
        }
    ).withColumns(
        {
            "net_rating": F.col("off_rating") - F.col("def_rating"),
            "ts_proxy": true_shooting_proxy(),
        }
    )


def add_rolling_form(df: DataFrame, stats: list[str], windows, means: dict[str, str] | None = None) -> DataFrame:
    """Rolling columns of each team's previous games, then the history means and the game's number in its season.

    They come last in time and share one shuffle: they are most of the table, and no later step has to shuffle them.
    """
    build = lambda w: rolling_columns(w, stats, windows)
    return with_history_windows(df, "team", build, reach=max(windows), reads=stats, means=means, number=("team_game_number", "season"))


def game_figures(team_master: DataFrame) -> DataFrame:
    """Team-game rows with everything that form is made of: rest, the opponent's figures and ratings."""
    df = team_master.withColumn("possessions", possessions())
    df = add_rest_features(df)
    df = add_opponent_stats(df)
    return add_ratings(df)


def add_form(figures: DataFrame, windows=TEAM_WINDOWS) -> DataFrame:
    """Rolling columns over 3 and 5 games of all figures, and the game's number."""
    stats = TEAM_ROLLING_STATS + (["win"] if "win" in figures.columns else [])
    return null_non_finite(add_rolling_form(figures, stats, windows))


def team_features(team_master: DataFrame, windows=TEAM_WINDOWS) -> DataFrame:
    """Team-game rows with rest, opponent, rating and rolling-form columns."""
    return add_form(game_figures(team_master), windows)


def history_means(team_master: DataFrame, stats=HISTORY_MEAN_STATS) -> DataFrame:
    """Each team-game row with the mean of every earlier game's value per statistic."""
    out = with_running_means(team_master, "team", {f"{s}_hist_mean": s for s in stats})
    return out.select("gameid", "team", "date", *[f"{s}_hist_mean" for s in stats])


def extended_game_figures(team_master: DataFrame) -> DataFrame:
    """Team-game rows with everything that extended form is made of: rest, shooting, the opponent's figures and ratings."""
    df = team_master.withColumn("possessions", possessions())
    df = df.withColumns(
        {
            "fg_pct_calc": safe_divide(F.col("fgm"), F.col("fga")),
            "efg_pct": effective_fg_pct(),
            "ts_pct_proxy": true_shooting_proxy(),
        }
    )
    df = add_rest_features(df)
    df = df.withColumn("rest_days", F.col("days_since_last_game"))
    df = add_opponent_stats(df, {"opp_efg_pct": "efg_pct", "opp_ts_pct": "ts_pct_proxy"})
    return add_ratings(df)


def add_extended_form(df: DataFrame) -> DataFrame:
    """Rolling columns over 3, 5 and 10 games of all figures, means over all earlier games, and the game's number."""
    stats = TEAM_ROLLING_STATS + ["plus_minus", "fg_pct_calc", "efg_pct", "ts_pct_proxy", "opp_efg_pct", "opp_ts_pct"]
    stats += ["win"] if "win" in df.columns else []
    return null_non_finite(add_rolling_form(df, stats, (3, 5, 10), {f"{s}_hist_mean": s for s in HISTORY_MEAN_STATS}))


def extended_team_features(team_master: DataFrame) -> DataFrame:
    """Team features widened for stronger win models.

    Adds a 10-game window to every rolling statistic, rolling plus-minus,
    rolling field-goal, effective field-goal and true-shooting percentages,
    the opponent's effective field-goal and true-shooting percentages from the
    same game (and their rolling forms), ``rest_days`` and all-history means.
    """
    return add_extended_form(extended_game_figures(team_master))


def player_features(player_master: DataFrame, windows=PLAYER_WINDOWS) -> DataFrame:
    """Every player-game row with lagged 3, 5 and 10-game form for points, rebounds, assists, minutes.

    Windows run per playerid over date (missing last) then gameid, ignoring
    seasons and team changes. A player has at most a few thousand games, so
    the plain window is bounded. Rows without a playerid get NULL form and are
    spread by game.
    """
    known = F.col("playerid").isNotNull()
    w = Window.partitionBy("playerid", F.when(~known, F.col("gameid"))).orderBy(*time_order())
    form = rolling_columns(w, PLAYER_ROLLING_STATS, windows, suffix_order="by_kind")
    return player_master.withColumns({name: F.when(known, value) for name, value in form.items()})
