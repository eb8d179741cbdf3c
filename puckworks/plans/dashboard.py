"""Questions the dashboard asks of the warehouse, each as one Spark plan.

Every function takes a :class:`~puckworks.plans.warehouse.Warehouse` (lazy
or stored) and a :class:`~puckworks.operators.filters.CohortFilter`. Results
stay distributed; profile lookups (pictures, logos, teams) are joins, so
only final rows ever reach the Spark driver, and only when the caller acts.

Order of steps follows the dashboard: defensive scores are normalised over
the filtered cohort (so they change with the filter), while each player's
best special-teams season is chosen over the whole leaderboard before the
filter (so a player whose best season lies outside the range is absent).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from puckworks.functions.labels import season_label
from puckworks.operators import dedup, distributions, ranking, scoring
from puckworks.operators.filters import ALL, CohortFilter
from puckworks.plans.warehouse import Warehouse
from puckworks.sources.pictures import one_picture_per_player

c = F.col

SEASON_KEYS = ["player_id", "team_id", "season_start"]
# Games a season row needs to count as a regular's season.
REGULAR_MIN_GAMES = 41


def _ids(df: DataFrame, column: str, ids: int | DataFrame) -> DataFrame:
    """Rows whose ``column`` equals one id or any id of a one-column DataFrame."""
    if isinstance(ids, DataFrame):
        keys = ids.select(c(ids.columns[0]).alias(column)).distinct()
        return df.join(keys, column, "left_semi")
    return df.where(c(column) == F.lit(ids))


def attach_player_and_team(rows: DataFrame, wh: Warehouse) -> DataFrame:
    """Left joins adding full name and position label (players) and team name (teams)."""
    players = wh.dim_player.select("player_id", "full_name", "primary_position")
    teams = wh.dim_team.select("team_id", "team_name")
    return rows.join(players, "player_id", "left").join(teams, "team_id", "left")


def with_pictures(rows: DataFrame, wh: Warehouse) -> DataFrame:
    """Add one headshot and hero image per row, matched on the id's decimal text."""
    pics = one_picture_per_player(wh.player_pics)
    joined = rows.join(pics, c("player_id").cast("string") == c("_pic_player_id"), "left")
    return joined.drop("_pic_player_id")


def with_team_logo(rows: DataFrame, wh: Warehouse) -> DataFrame:
    logos = wh.dim_team.select(c("team_id").alias("_logo_team_id"), "team_pic_url")
    joined = rows.join(logos, c("team_id") == c("_logo_team_id"), "left")
    return joined.drop("_logo_team_id")


# ------------------------------------------------------------ season cohorts


def leaderboard_cohort(wh: Warehouse, f: CohortFilter = ALL) -> DataFrame:
    """Qualifying season rows within the filter, with names, for the leaderboard."""
    rows = attach_player_and_team(wh.leaderboard_season_level_stats, wh).where(f.predicate())
    return rows.select(
        *SEASON_KEYS,
        "games_played",
        c("total_toi_min").alias("total_minutes"),
        "total_takeaways",
        "total_giveaways",
        "total_blocked",
        "total_hits",
        "takeaways_per_60mins",
        "giveaways_per_60mins",
        "blocked_shots_per_60minute",
        "hits_per_60minute",
        "full_name",
        "primary_position",
        "team_name",
        "total_goals",
        "total_assists",
        "total_points",
        "goals_per_60minute",
        "assists_per_60minute",
        (c("goals_per_60minute") + c("assists_per_60minute")).alias("total_points_per_60minute"),
    )


def regulars_cohort(wh: Warehouse, f: CohortFilter = ALL, min_games: int = REGULAR_MIN_GAMES) -> DataFrame:
    """Season rows with at least ``min_games`` games (no scoring thresholds) within the filter."""
    regular = wh.agg_player_season_stats.where(c("games_played") >= min_games)
    rows = attach_player_and_team(regular, wh).where(f.predicate())
    return rows.select(
        *SEASON_KEYS,
        "games_played",
        "total_toi_min",
        "total_goals",
        "total_assists",
        "total_points",
        (c("goals_per_60minute") + c("assists_per_60minute")).alias("total_points_per_60_minute"),
        "full_name",
        "primary_position",
        "team_name",
    )


def scoring_leaders(wh: Warehouse, f: CohortFilter = ALL, k: int = 10, min_games: int = 1) -> DataFrame:
    """The ``k`` season rows with the most points per 60 among rows with ``min_games`` games.

    Unlike the leaderboard this ranks every season row, so it answers even
    when no season meets the qualification thresholds.
    """
    rows = attach_player_and_team(wh.agg_player_season_stats.where(c("games_played") >= min_games), wh)
    rows = rows.where(f.predicate()).withColumn(
        "total_points_per_60minute", c("goals_per_60minute") + c("assists_per_60minute")
    )
    top = ranking.top_k(rows, "total_points_per_60minute", k, SEASON_KEYS, rank_col="rank")
    return top.select(
        c("rank").cast("int").alias("rank"),
        *SEASON_KEYS,
        season_label(c("season_start")).alias("season_label"),
        "full_name",
        "primary_position",
        "team_name",
        "games_played",
        "total_goals",
        "total_assists",
        "total_points",
        "total_points_per_60minute",
    )


def season_defensive_scores(wh: Warehouse, f: CohortFilter = ALL) -> DataFrame:
    """Defensive score of every cohort row from rates normalised over the cohort."""
    cohort = leaderboard_cohort(wh, f)
    return scoring.with_defensive_score(
        cohort,
        blocked="blocked_shots_per_60minute",
        takeaways="takeaways_per_60mins",
        giveaways="giveaways_per_60mins",
        hits="hits_per_60minute",
        keys=SEASON_KEYS,
    )


def best_offensive_season(wh: Warehouse, f: CohortFilter = ALL) -> DataFrame:
    """The cohort row with the most points per 60, with pictures and team logo."""
    top = ranking.top_k(leaderboard_cohort(wh, f), "total_points_per_60minute", 1, SEASON_KEYS)
    out = with_pictures(with_team_logo(top, wh), wh)
    return out.select(
        *SEASON_KEYS,
        season_label(c("season_start")).alias("season_label"),
        "full_name",
        "primary_position",
        "team_name",
        "games_played",
        "total_minutes",
        "total_goals",
        "total_assists",
        "total_points",
        "total_points_per_60minute",
        "team_pic_url",
        "headshot",
        "heroimage",
    )


def best_defensive_season(wh: Warehouse, f: CohortFilter = ALL) -> DataFrame:
    """The cohort row with the highest defensive score, with pictures and team logo."""
    cohort = leaderboard_cohort(wh, f)
    scored = scoring.with_defensive_score(
        cohort, "blocked_shots_per_60minute", "takeaways_per_60mins", "giveaways_per_60mins", "hits_per_60minute"
    )
    top = ranking.top_k(scored, "defensive_score", 1, SEASON_KEYS)
    out = with_pictures(with_team_logo(top, wh), wh)
    return out.select(
        *SEASON_KEYS,
        season_label(c("season_start")).alias("season_label"),
        "full_name",
        "primary_position",
        "team_name",
        "games_played",
        "total_minutes",
        "total_takeaways",
        "total_giveaways",
        "total_blocked",
        "total_hits",
        "defensive_score",
        "team_pic_url",
        "headshot",
        "heroimage",
    )


def season_top10_offense(wh: Warehouse, f: CohortFilter = ALL, k: int = 10) -> DataFrame:
    """The ``k`` best offensive cohort rows within each season."""
    ranked = ranking.top_k_per_group(
        leaderboard_cohort(wh, f), ["season_start"], "total_points_per_60minute", k, ["player_id", "team_id"]
    )
    return ranked.select(
        "season_start",
        c("rank").cast("int").alias("rank"),
        "player_id",
        "team_id",
        "full_name",
        "team_name",
        "total_points_per_60minute",
    )


# ------------------------------------------------------------ careers


def career_rollup(wh: Warehouse, f: CohortFilter = ALL) -> DataFrame:
    """Qualifying seasons rolled up per player over the chosen seasons and positions.

    No team filter applies. Mean rates are plain, unweighted means of the
    season rates.
    """
    players = wh.dim_player.select("player_id", "full_name", "primary_position")
    rows = wh.leaderboard_season_level_stats.join(players, "player_id", "left").where(
        f.predicate(team_name=None)
    )
    return rows.groupBy("player_id", "full_name").agg(
        F.min("season_start").alias("season_from"),
        F.max("season_start").alias("season_to"),
        F.sum("games_played").alias("games_played"),
        F.sum("total_goals").alias("total_goals"),
        F.sum("total_assists").alias("total_assists"),
        F.sum("total_points").alias("total_points"),
        F.sum("total_shots").alias("total_shots"),
        F.sum("total_toi_min").alias("toi"),
        (F.avg("goals_per_60minute") + F.avg("assists_per_60minute")).alias("avg_points_per_60min"),
        F.sum("total_hits").alias("total_hits"),
        F.sum("total_blocked").alias("total_blocked"),
        F.sum("total_takeaways").alias("total_takeaways"),
        F.sum("total_giveaways").alias("total_giveaways"),
        F.avg("giveaways_per_60mins").alias("avg_giveaways_per_60min"),
        F.avg("takeaways_per_60mins").alias("avg_takeaways_per_60min"),
        F.avg("blocked_shots_per_60minute").alias("avg_blocked_shots_per_60min"),
        F.avg("hits_per_60minute").alias("avg_hits_per_60min"),
    )


def career_defensive_scores(wh: Warehouse, f: CohortFilter = ALL) -> DataFrame:
    """Defensive score of every career from mean rates normalised over all careers."""
    return scoring.with_defensive_score(
        career_rollup(wh, f),
        blocked="avg_blocked_shots_per_60min",
        takeaways="avg_takeaways_per_60min",
        giveaways="avg_giveaways_per_60min",
        hits="avg_hits_per_60min",
        keys=["player_id", "full_name"],
    )


def career_team_names(wh: Warehouse, players: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL names of all teams the given players have game facts for."""
    ids = players.select("player_id").distinct()
    named = wh.player_teams.join(ids, "player_id", "left_semi").join(wh.dim_team.select("team_id", "team_name"), "team_id", "left")
    return named.groupBy("player_id").agg(F.sort_array(F.collect_set("team_name")).alias("team_names"))


def _career_profile(wh: Warehouse, careers: DataFrame) -> DataFrame:
    """Careers with position label, every team played for, and pictures."""
    position = wh.dim_player.select("player_id", "primary_position")
    teams = career_team_names(wh, careers)
    out = careers.join(position, "player_id", "left").join(teams, "player_id", "left")
    out = out.withColumn("team_names", F.coalesce(c("team_names"), F.array().cast("array<string>")))
    return with_pictures(out, wh)


def best_offensive_career(wh: Warehouse, f: CohortFilter = ALL) -> DataFrame:
    """The career with the most mean points per 60, with position, teams and pictures."""
    top = ranking.top_k(career_rollup(wh, f), "avg_points_per_60min", 1, ["player_id"])
    out = _career_profile(wh, top)
    return out.select(
        "player_id",
        "full_name",
        "primary_position",
        season_label(c("season_from"), c("season_to")).alias("career_label"),
        "season_from",
        "season_to",
        "games_played",
        "toi",
        "total_goals",
        "total_assists",
        "total_points",
        "avg_points_per_60min",
        "team_names",
        "headshot",
        "heroimage",
    )


def best_defensive_career(wh: Warehouse, f: CohortFilter = ALL) -> DataFrame:
    """The career with the highest defensive score, with position, teams and pictures."""
    careers = career_rollup(wh, f)
    scored = scoring.with_defensive_score(
        careers, "avg_blocked_shots_per_60min", "avg_takeaways_per_60min", "avg_giveaways_per_60min",
        "avg_hits_per_60min",
    )
    top = ranking.top_k(scored, "defensive_score", 1, ["player_id"])
    out = _career_profile(wh, top)
    return out.select(
        "player_id",
        "full_name",
        "primary_position",
        season_label(c("season_from"), c("season_to")).alias("career_label"),
        "season_from",
        "season_to",
        "games_played",
        "toi",
        "total_takeaways",
        "total_giveaways",
        "total_blocked",
        "total_hits",
        "defensive_score",
        "team_names",
        "headshot",
        "heroimage",
    )


def player_career_profile(wh: Warehouse, f: CohortFilter = ALL) -> DataFrame:
    """A profile for every player with a qualifying season in the filter."""
    out = _career_profile(wh, career_rollup(wh, f))
    return out.select(
        "player_id",
        "full_name",
        "primary_position",
        "season_from",
        "season_to",
        "games_played",
        "total_points",
        "avg_points_per_60min",
        "team_names",
        "headshot",
        "heroimage",
    )


# ------------------------------------------------------------ special teams


def best_power_play_seasons(wh: Warehouse) -> DataFrame:
    """Each player's single best power-play season over the whole leaderboard."""
    return dedup.best_per_key(wh.leaderboard_season_level_stats, ["player_id"], "total_pp_points_per_60minute")


def best_penalty_kill_seasons(wh: Warehouse) -> DataFrame:
    """Each player's single best short-handed season over the whole leaderboard."""
    return dedup.best_per_key(wh.leaderboard_season_level_stats, ["player_id"], "total_sh_points_per_60minute")


def _special_teams_top(best: DataFrame, wh: Warehouse, f: CohortFilter, prefix: str, k: int) -> DataFrame:
    rate = f"total_{prefix}_points_per_60minute"
    rows = attach_player_and_team(best, wh).where(f.predicate())
    top = ranking.top_k(rows, rate, k, SEASON_KEYS, rank_col="rank")
    return top.select(
        c("rank").cast("int").alias("rank"),
        *SEASON_KEYS,
        season_label(c("season_start")).alias("season_label"),
        "games_played",
        f"total_{prefix}_points",
        f"total_{prefix}_minutes",
        rate,
        "full_name",
        "primary_position",
        "team_name",
    )


def top_power_play(wh: Warehouse, f: CohortFilter = ALL, k: int = 10) -> DataFrame:
    """Top ``k`` best power-play seasons per player, filtered after the choice."""
    return _special_teams_top(best_power_play_seasons(wh), wh, f, "pp", k)


def top_penalty_kill(wh: Warehouse, f: CohortFilter = ALL, k: int = 10) -> DataFrame:
    """Top ``k`` best short-handed seasons per player, filtered after the choice."""
    return _special_teams_top(best_penalty_kill_seasons(wh), wh, f, "sh", k)


# ------------------------------------------------------------ distributions


def position_box_stats(wh: Warehouse, f: CohortFilter = ALL) -> DataFrame:
    """Box-plot numbers of points per 60 by position over regular seasons."""
    return distributions.box_stats(regulars_cohort(wh, f), "primary_position", "total_points_per_60_minute")


def position_density(wh: Warehouse, f: CohortFilter = ALL, points: int = 100) -> DataFrame:
    """Kernel density of points per 60 by position over regular seasons."""
    return distributions.kernel_density(
        regulars_cohort(wh, f), "primary_position", "total_points_per_60_minute", points
    )


def approx_position_quantiles(wh: Warehouse, f: CohortFilter = ALL) -> DataFrame:
    """Approximate quartiles of points per 60 by position, in one pass."""
    return distributions.approx_quartiles(regulars_cohort(wh, f), "primary_position", "total_points_per_60_minute")


def position_scoring_by_season(wh: Warehouse, f: CohortFilter = ALL) -> DataFrame:
    """Per season and position: regular seasons, mean and best points per 60."""
    v = c("total_points_per_60_minute")
    return regulars_cohort(wh, f).groupBy("season_start", "primary_position").agg(
        F.count(F.lit(1)).cast("bigint").alias("player_seasons"),
        F.avg(v).alias("mean_points_per_60"),
        F.max(v).alias("max_points_per_60"),
    )


# ------------------------------------------------------------ filter options and lookups


def season_bounds(wh: Warehouse) -> DataFrame:
    """First and last season of the season table: the season filter's range."""
    return wh.agg_player_season_stats.agg(
        F.min("season_start").alias("min_date"), F.max("season_start").alias("max_date")
    )


def distinct_teams(wh: Warehouse) -> DataFrame:
    return wh.dim_team.select("team_name").distinct()


def distinct_positions(wh: Warehouse) -> DataFrame:
    return wh.dim_player.select("primary_position").distinct()


def player_pictures(wh: Warehouse, player_id: int | DataFrame) -> DataFrame:
    """Every picture record of a player, matched on the id's decimal text."""
    pics = wh.player_pics
    if isinstance(player_id, DataFrame):
        wanted = player_id.select(c(player_id.columns[0]).cast("string").alias("player_id"))
        rows = pics.join(wanted.distinct(), "player_id", "left_semi")
    else:
        rows = pics.where(c("player_id") == F.lit(str(player_id)))
    return rows.select(c("player_id").cast("bigint").alias("player_id"), "headshot", "heroimage")


def team_logo(wh: Warehouse, team_id: int | DataFrame) -> DataFrame:
    return _ids(wh.dim_team, "team_id", team_id).select("team_pic_url")


def player_position(wh: Warehouse, player_id: int | DataFrame) -> DataFrame:
    return _ids(wh.dim_player, "player_id", player_id).select("primary_position")


def career_teams(wh: Warehouse, player_id: int | DataFrame) -> DataFrame:
    """Distinct (team name, logo) pairs over all of a player's facts, ignoring any filter."""
    played = _ids(wh.player_teams, "player_id", player_id)
    teams = wh.dim_team.select("team_id", "team_name", "team_pic_url")
    return played.join(teams, "team_id", "left").select("team_name", "team_pic_url").distinct()


def most_active_player(wh: Warehouse) -> DataFrame:
    """One-row DataFrame: the player id with the most fact rows (smallest id on ties)."""
    counts = wh.fct_player_game_stats.where(c("player_id").isNotNull()).groupBy("player_id").count()
    return counts.orderBy(c("count").desc(), c("player_id").asc()).limit(1).select("player_id")


def smallest_id(df: DataFrame, column: str, as_number: bool = False) -> DataFrame:
    """One-row DataFrame holding the smallest non-NULL value of ``column``."""
    v: Column = c(column).cast("bigint") if as_number else c(column)
    return df.where(c(column).isNotNull()).agg(F.min(v).alias(column))


# ------------------------------------------------------------ whole views

VIEW_COLUMNS = (
    "section", "rank", "player_id", "team_id", "season_start", "label",
    "full_name", "primary_position", "team_name", "headshot", "heroimage", "metric", "value",
)


def _section(df: DataFrame, section: str, metrics: dict[str, str], label: Column | None = None,
             rank: str | None = None) -> DataFrame:
    """Rows of ``df`` in the long view shape, one row per (input row, metric)."""

    def col_or_null(name: str, kind: str) -> Column:
        return c(name).cast(kind) if name in df.columns else F.lit(None).cast(kind)

    pairs = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), c(src).cast("double").alias("value")) for m, src in metrics.items()
    ]))
    return df.select(
        F.lit(section).alias("section"),
        (c(rank).cast("int") if rank else F.lit(None).cast("int")).alias("rank"),
        col_or_null("player_id", "bigint").alias("player_id"),
        col_or_null("team_id", "bigint").alias("team_id"),
        col_or_null("season_start", "bigint").alias("season_start"),
        (label if label is not None else F.lit(None).cast("string")).alias("label"),
        col_or_null("full_name", "string").alias("full_name"),
        col_or_null("primary_position", "string").alias("primary_position"),
        col_or_null("team_name", "string").alias("team_name"),
        col_or_null("headshot", "string").alias("headshot"),
        col_or_null("heroimage", "string").alias("heroimage"),
        pairs.alias("_m"),
    ).select(*VIEW_COLUMNS[:-2], "_m.metric", "_m.value")


def _distribution_sections(wh: Warehouse, f: CohortFilter) -> DataFrame:
    box = position_box_stats(wh, f)
    density = _section(position_density(wh, f), "position_density", {"x": "x", "density": "density"}, rank="grid_index")
    return density.unionByName(_section(box, "position_box", {k: k for k in
                    ("n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")}))


def _special_sections(wh: Warehouse, f: CohortFilter) -> DataFrame:
    pp = _section(top_power_play(wh, f), "top_power_play",
                  {"total_pp_points_per_60minute": "total_pp_points_per_60minute"}, c("season_label"), "rank")
    pk = _section(top_penalty_kill(wh, f), "top_penalty_kill",
                  {"total_sh_points_per_60minute": "total_sh_points_per_60minute"}, c("season_label"), "rank")
    return pp.unionByName(pk)


def season_view(wh: Warehouse, f: CohortFilter = ALL) -> DataFrame:
    """Everything the season view shows for one filter, as one long table.

    Sections: the leaderboard cohort, the best offensive and defensive
    seasons, box-plot numbers and densities by position, and the special-teams top tens.
    """
    cohort = leaderboard_cohort(wh, f)
    label = season_label(c("season_start"))
    return (
        _section(cohort, "leaderboard", {"total_points_per_60minute": "total_points_per_60minute",
                                         "games_played": "games_played"}, label)
        .unionByName(_section(best_offensive_season(wh, f), "best_offensive_season",
                              {"total_points_per_60minute": "total_points_per_60minute"}, c("season_label")))
        .unionByName(_section(best_defensive_season(wh, f), "best_defensive_season",
                              {"defensive_score": "defensive_score"}, c("season_label")))
        .unionByName(_distribution_sections(wh, f))
        .unionByName(_special_sections(wh, f))
    )


def career_view(wh: Warehouse, f: CohortFilter = ALL) -> DataFrame:
    """Everything the career view shows for one filter, as one long table.

    Sections: the career rollup, the best offensive and defensive careers
    (with every team played for in ``team_name``, comma-separated, and their pictures),
    box-plot numbers and densities by position, and the special-teams top tens.
    """
    careers = career_rollup(wh, f).join(wh.dim_player.select("player_id", "primary_position"), "player_id", "left")
    span = season_label(c("season_from"), c("season_to"))
    best_off = best_offensive_career(wh, f).withColumn("team_name", F.array_join("team_names", ", "))
    best_def = best_defensive_career(wh, f).withColumn("team_name", F.array_join("team_names", ", "))
    return (
        _section(careers, "careers", {"avg_points_per_60min": "avg_points_per_60min",
                                      "games_played": "games_played"}, span)
        .unionByName(_section(best_off, "best_offensive_career",
                              {"avg_points_per_60min": "avg_points_per_60min"}, c("career_label")))
        .unionByName(_section(best_def, "best_defensive_career",
                              {"defensive_score": "defensive_score"}, c("career_label")))
        .unionByName(_distribution_sections(wh, f))
        .unionByName(_special_sections(wh, f))
    )
