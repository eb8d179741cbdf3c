"""Season aggregation of skater-game facts.

All measures of a (player, team, season) row are computed in one
``groupBy().agg()``: sums and the set of games are combined inside every map
task before the shuffle, so a hot group costs one partial row per task, which
holds each of its games once. Rates are derived from the summed values after the aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckworks.functions.rates import Rate, whole_minutes, with_rates

SEASON_KEYS = ("player_id", "team_id", "season_start")

# Summed fact column -> season total column.
_TOTALS = [
    ("goals", "total_goals"),
    ("assists", "total_assists"),
    ("points", "total_points"),
    ("shots_on_goal", "total_shots"),
    ("face_off_wins", "total_faceoff_wins"),
    ("face_off_taken", "total_faceoffs"),
    ("hits", "total_hits"),
    ("blocked_shots", "total_blocked"),
    ("takeaways", "total_takeaways"),
    ("giveaways", "total_giveaways"),
    ("pp_points", "total_pp_points"),
    ("sh_points", "total_sh_points"),
]


def season_sums(facts: DataFrame, keys: Sequence[str] = SEASON_KEYS) -> DataFrame:
    """The set of games, sums of every measure and summed seconds per group.

    An all-NULL measure sums to NULL. Points are summed per line
    (goals + assists), so a line with either part NULL adds nothing. Sums of
    several parts of the facts can be merged with :func:`merged_sums`.
    """
    f = facts.select(
        *keys,
        "game_id",
        *[c for c, _ in _TOTALS if c not in ("points", "pp_points", "sh_points")],
        (F.col("goals") + F.col("assists")).alias("points"),
        (F.col("power_play_goals") + F.col("power_play_assists")).alias("pp_points"),
        (F.col("short_handed_goals") + F.col("short_handed_assists")).alias("sh_points"),
        "time_on_ice",
        "power_play_time_on_ice",
        "short_handed_time_on_ice",
    )
    return f.groupBy(*keys).agg(
        # A distinct count would first deal out one row per game, with all sums.
        F.collect_set("game_id").alias("games"),
        *[F.sum(c).alias(out) for c, out in _TOTALS],
        F.sum("time_on_ice").alias("_toi_s"),
        F.sum("power_play_time_on_ice").alias("_pp_s"),
        F.sum("short_handed_time_on_ice").alias("_sh_s"),
    )


def merged_sums(parts: DataFrame, keys: Sequence[str] = SEASON_KEYS) -> DataFrame:
    """What :func:`season_sums` gives for all facts, from its results for parts of them."""
    sums = [x for x in parts.columns if x not in (*keys, "games")]
    games = F.array_distinct(F.flatten(F.collect_list("games")))
    return parts.groupBy(*keys).agg(games.alias("games"), *[F.sum(x).alias(x) for x in sums])


def season_totals(facts: DataFrame, keys: Sequence[str] = SEASON_KEYS) -> DataFrame:
    """:func:`season_sums` with the number of distinct games."""
    return games_counted(season_sums(facts, keys))


def games_counted(sums: DataFrame) -> DataFrame:
    return sums.withColumn("games_played", F.size("games")).drop("games")


SEASON_COLUMNS = (
    "games_played",
    "total_goals",
    "total_assists",
    "total_points",
    "total_shots",
    "total_toi_min",
    "total_faceoff_wins",
    "total_faceoffs",
    "total_hits",
    "total_blocked",
    "total_takeaways",
    "total_giveaways",
    "hits_per_60minute",
    "blocked_shots_per_60minute",
    "goals_per_60minute",
    "assists_per_60minute",
    "takeaways_per_60mins",
    "giveaways_per_60mins",
    "total_pp_points",
    "total_pp_minutes",
    "total_pp_points_per_60minute",
    "total_sh_points",
    "total_sh_minutes",
    "total_sh_points_per_60minute",
)


def season_rates(totals: DataFrame, keys: Sequence[str] = SEASON_KEYS) -> DataFrame:
    """Whole minutes and per-60 rates from :func:`season_totals`, in output order.

    Minutes are the summed seconds over 60, or one minute when the sum is 0.
    Hit, block, takeaway and giveaway rates read 0 when their total is NULL;
    goal and assist rates stay NULL. Special-teams rates use their own ice time.
    """
    c = F.col

    def per60(name: str, total: str, seconds: str = "_toi_s", null_as: float | None = None) -> Rate:
        return Rate(name, c(total), seconds, 2, per60=True, zero_as="minute", null_as=null_as)

    with_minutes = totals.withColumns(
        {
            "games_played": c("games_played").cast("bigint"),
            "total_toi_min": whole_minutes(c("_toi_s")),
            "total_pp_minutes": whole_minutes(c("_pp_s")),
            "total_sh_minutes": whole_minutes(c("_sh_s")),
        }
    )
    rated = with_rates(
        with_minutes,
        [
            per60("hits_per_60minute", "total_hits", null_as=0.0),
            per60("blocked_shots_per_60minute", "total_blocked", null_as=0.0),
            per60("goals_per_60minute", "total_goals"),
            per60("assists_per_60minute", "total_assists"),
            per60("takeaways_per_60mins", "total_takeaways", null_as=0.0),
            per60("giveaways_per_60mins", "total_giveaways", null_as=0.0),
            per60("total_pp_points_per_60minute", "total_pp_points", "_pp_s"),
            per60("total_sh_points_per_60minute", "total_sh_points", "_sh_s"),
        ],
    )
    return rated.select(*keys, *SEASON_COLUMNS)


def season_stats(facts: DataFrame, keys: Sequence[str] = SEASON_KEYS) -> DataFrame:
    """Totals and rates per group: :func:`season_totals` then :func:`season_rates`."""
    return season_rates(season_totals(facts, keys), keys)


def qualifies(
    min_games: int = 41,
    min_goals_per_game: float = 0.25,
    min_assists_per_game: float = 0.375,
    min_points_per_game: float = 0.625,
):
    """Predicate of a regular, productive season row; a NULL total fails."""
    gp = F.col("games_played").cast("double")
    pred = (
        (F.col("games_played") >= min_games)
        & (F.try_divide(F.col("total_goals").cast("double"), gp) >= min_goals_per_game)
        & (F.try_divide(F.col("total_assists").cast("double"), gp) >= min_assists_per_game)
        & (F.try_divide(F.col("total_points").cast("double"), gp) >= min_points_per_game)
    )
    return F.coalesce(pred, F.lit(False))
