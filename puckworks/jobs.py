"""Jobs: one function per question, each taking ``(spark, source_dir)``.

``source_dir`` is a folder of raw exports and lookup lists stored as
``<name>.parquet``. Each job builds what it needs lazily from those files
(see :class:`~puckworks.plans.warehouse.Warehouse`) and returns a DataFrame;
nothing runs until the caller acts on it. Jobs whose purpose is to store a
table write it to the table store under the session's shared folder
(``spark.checkpoint.dir``) and return the stored copy.

Dashboard questions use the default filter: every season, every labelled
position and every named team. Use :mod:`puckworks.plans.dashboard` directly
for other filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puckworks import schemas
from puckworks.plans import dashboard, quality, reports, skaters, teams
from puckworks.plans.warehouse import STORED_MODELS, StoredWarehouse, Warehouse, built_warehouse, row_counts
from puckworks.session import warehouse_dir
from puckworks.sources.pictures import player_pictures_from_json
from puckworks.sources.raw import RawTables, missing_to_null
from puckworks.sources.store import TableStore

c = F.col


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    """The stored warehouse of the source's current snapshot (built on first use)."""
    return built_warehouse(spark, source_dir)


def _store(spark: SparkSession) -> TableStore:
    return TableStore(spark, warehouse_dir(spark))


# ------------------------------------------------------------ loads


def _load_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read an export with its declared schema, NULL its missing markers, store it."""
    table = missing_to_null(RawTables(spark, source_dir).exported(name))
    return _store(spark).replace(table, name)


def load_raw_game_skater_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_raw(spark, source_dir, "raw_game_skater_stats")


def load_raw_game(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_raw(spark, source_dir, "raw_game")


def load_raw_player_info(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_raw(spark, source_dir, "raw_player_info")


def load_raw_team_info(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load_raw(spark, source_dir, "raw_team_info")


def load_player_pics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract id, headshot and hero image from every fetched player file and store them."""
    files = RawTables(spark, source_dir).exported("player_json")
    return _store(spark).replace(player_pictures_from_json(files), "player_pics")


def load_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the three lookup lists as typed tables; return them as one tagged union."""
    raw = RawTables(spark, source_dir)
    store = _store(spark)
    countries = store.replace(raw.lookup("country_mapping"), "country_mapping")
    states = store.replace(raw.lookup("state_mapping"), "state_mapping")
    logos = store.replace(raw.lookup("team_logos"), "team_logos")
    none_s, none_l = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    return (
        countries.select(F.lit("country").alias("lookup"), c("code"), none_l.alias("team_id"),
                         c("country").alias("name"), none_s.alias("url"))
        .unionByName(states.select(F.lit("state").alias("lookup"), c("abbr").alias("code"), none_l.alias("team_id"),
                                   c("state").alias("name"), none_s.alias("url")))
        .unionByName(logos.select(F.lit("team_logo").alias("lookup"), none_s.alias("code"),
                                  c("id").cast("bigint").alias("team_id"), c("team_name").alias("name"),
                                  c("team_pic_url").alias("url")))
    )


# ------------------------------------------------------------ models (stored)


def _stored_model(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return StoredWarehouse(spark, source_dir).model(name)


def cleaned_game(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_model(spark, source_dir, "cleaned_game")


def cleaned_game_skater_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_model(spark, source_dir, "cleaned_game_skater_stats")


def cleaned_player_info(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_model(spark, source_dir, "cleaned_player_info")


def cleaned_team_info(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_model(spark, source_dir, "cleaned_team_info")


def dim_game(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_model(spark, source_dir, "dim_game")


def dim_player(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_model(spark, source_dir, "dim_player")


def dim_team(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_model(spark, source_dir, "dim_team")


def fct_player_game_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_model(spark, source_dir, "fct_player_game_stats")


def agg_player_season_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_model(spark, source_dir, "agg_player_season_stats")


def leaderboard_season_level_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_model(spark, source_dir, "leaderboard_season_level_stats")


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the lookups and all ten models in dependency order, then run the checks.

    Returns one row per stored model with its row count. The quality report
    of the build is stored beside the models; error-severity failures are
    reported there rather than raised, so a build of dirty data completes.
    Dashboard questions on the same source snapshot then read this build.
    """
    wh = built_warehouse(spark, source_dir, rebuild=True)
    return row_counts({name: wh.model(name) for name in STORED_MODELS})


# ------------------------------------------------------------ dashboard questions


def scoring_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten season rows with the most points per 60 minutes, over every season row."""
    return dashboard.scoring_leaders(_wh(spark, source_dir))


def season_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dashboard's season view for the default filter, as one long table."""
    return dashboard.season_view(_wh(spark, source_dir))


def career_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dashboard's career view for the default filter, as one long table."""
    return dashboard.career_view(_wh(spark, source_dir))


def leaderboard_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.leaderboard_cohort(_wh(spark, source_dir))


def regulars_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.regulars_cohort(_wh(spark, source_dir))


def season_defensive_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.season_defensive_scores(_wh(spark, source_dir))


def best_offensive_season(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.best_offensive_season(_wh(spark, source_dir))


def best_defensive_season(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.best_defensive_season(_wh(spark, source_dir))


def season_top10_offense(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.season_top10_offense(_wh(spark, source_dir))


def career_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.career_rollup(_wh(spark, source_dir))


def career_defensive_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.career_defensive_scores(_wh(spark, source_dir))


def best_offensive_career(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.best_offensive_career(_wh(spark, source_dir))


def best_defensive_career(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.best_defensive_career(_wh(spark, source_dir))


def player_career_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.player_career_profile(_wh(spark, source_dir))


def best_power_play_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.best_power_play_seasons(_wh(spark, source_dir))


def top_power_play(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.top_power_play(_wh(spark, source_dir))


def top_penalty_kill(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.top_penalty_kill(_wh(spark, source_dir))


def position_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.position_box_stats(_wh(spark, source_dir))


def position_density(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.position_density(_wh(spark, source_dir))


def approx_position_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.approx_position_quantiles(_wh(spark, source_dir))


def position_scoring_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.position_scoring_by_season(_wh(spark, source_dir))


def season_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.season_bounds(_wh(spark, source_dir))


def distinct_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.distinct_teams(_wh(spark, source_dir))


def distinct_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.distinct_positions(_wh(spark, source_dir))


def player_pictures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pictures of the player with the smallest numeric id among picture records."""
    wh = _wh(spark, source_dir)
    ids = wh.player_pics.select(c("player_id").try_cast("bigint").alias("player_id"))
    return dashboard.player_pictures(wh, dashboard.smallest_id(ids, "player_id"))


def team_logo(spark: SparkSession, source_dir: str, team_id: int = 6) -> DataFrame:
    """Logo URL of one team (team 6 unless given)."""
    return dashboard.team_logo(_wh(spark, source_dir), team_id)


def player_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position label of the player with the smallest id in the player dimension."""
    wh = _wh(spark, source_dir)
    return dashboard.player_position(wh, dashboard.smallest_id(wh.dim_player, "player_id"))


def career_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every team of the player with the most game facts (smallest id on ties)."""
    wh = _wh(spark, source_dir)
    return dashboard.career_teams(wh, dashboard.most_active_player(wh))


# ------------------------------------------------------------ teams and skaters


def team_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    return teams.team_standings(_wh(spark, source_dir))


def team_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return teams.team_ratings(_wh(spark, source_dir))


def game_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return teams.game_forecast(_wh(spark, source_dir))


def score_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    return teams.score_mismatches(_wh(spark, source_dir))


def point_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return skaters.point_streaks(_wh(spark, source_dir))


def teammate_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return skaters.teammate_impact(_wh(spark, source_dir))


def skater_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return skaters.skater_ratings(_wh(spark, source_dir))


def age_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return skaters.age_curve(_wh(spark, source_dir))


def scoring_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return skaters.scoring_forecast(_wh(spark, source_dir))


def similar_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    return skaters.similar_seasons(_wh(spark, source_dir))


# ------------------------------------------------------------ reports


def shared_franchises(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.shared_franchises(_wh(spark, source_dir))


def winning_team_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.winning_team_values(_wh(spark, source_dir))


def traded_player_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.traded_player_seasons(_wh(spark, source_dir))


def approx_games_played(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_games_played(_wh(spark, source_dir))


def lookup_misses(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.lookup_misses(_wh(spark, source_dir))


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.orphan_references(_wh(spark, source_dir))


def quarantine_stat_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected raw stat lines with reasons, stored as the quarantine table."""
    rejected = reports.quarantine_stat_lines(_wh(spark, source_dir).raw_game_skater_stats)
    return _store(spark).replace(rejected, "quarantine_stat_lines")


# ------------------------------------------------------------ checks


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.quality_report(_wh(spark, source_dir))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.not_null_failures(_wh(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unique_failures(_wh(spark, source_dir))


def check_unique_combination(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unique_combination_failures(_wh(spark, source_dir))


def check_relationship(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.relationship_failures(_wh(spark, source_dir))


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.accepted_values_failures(_wh(spark, source_dir))


def check_accepted_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.accepted_range_failures(_wh(spark, source_dir))


def check_distinct_opponents(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.distinct_opponents_failures(_wh(spark, source_dir))


def check_special_teams_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.special_teams_subtotals_failures(_wh(spark, source_dir))


def check_ice_time_budget(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.ice_time_budget_failures(_wh(spark, source_dir))


__all__ = [name for name in dir() if not name.startswith("_")] + ["STORED_MODELS", "schemas"]
