"""The warehouse models: cleaned tables, dimensions, the fact and season tables.

Each model is a pure ``DataFrame -> DataFrame`` function of its inputs. Raw
inputs are expected with missing-value markers already turned into NULL (see
:mod:`puckworks.sources.raw`); the models apply the marker rules again where
a column is parsed, so text read without that step parses the same way.

Step order is part of the meaning and is kept: stat lines are deduplicated
on their raw text keys before quotes are stripped and before the validity
rules run, so ``"7"`` and ``7`` are different lines, and a rejected survivor
removes its key even when a discarded copy was valid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckworks.functions import labels, parsing
from puckworks.functions.keys import surrogate_key
from puckworks.functions.rates import Rate, guarded_percentage, with_rates
from puckworks.operators import aggregate, dedup, joins
from puckworks.operators.filters import filter_valid_stat_lines

c = F.col

# ---------------------------------------------------------------- renames


def src_game(raw: DataFrame) -> DataFrame:
    return raw.withColumnsRenamed(
        {
            "type": "game_type",
            "date_time_gmt": "game_datetime_utc",
            "away_goals": "away_team_goals",
            "home_goals": "home_team_goals",
            "outcome": "game_outcome",
            "venue_link": "venue_api_link",
            "venue_time_zone_tz": "venue_time_zone_label",
        }
    )


def src_game_skater_stats(raw: DataFrame) -> DataFrame:
    return raw.withColumnsRenamed(
        {"shots": "shots_on_goal", "blocked": "blocked_shots", "plusminus": "plus_minus_rating"}
    )


def src_player_info(raw: DataFrame) -> DataFrame:
    return raw.withColumnsRenamed(
        {"height": "height_inches", "weight": "weight_pounds", "shoots_catches": "shoots_or_catches_side"}
    )


def src_team_info(raw: DataFrame) -> DataFrame:
    return raw.withColumnsRenamed(
        {
            "short_name": "team_location",
            "team_name": "team_nickname",
            "abbreviation": "team_abbreviation",
            "link": "team_api_link",
        }
    )


# ---------------------------------------------------------------- cleaned


def convert_game(src: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed columns of one game record (after renaming), in output order.

    Columns named in ``keep`` are passed through after the typed ones.
    """
    return src.select(
        c("game_id").cast("bigint").alias("game_id"),
        parsing.season_start(c("season")).alias("season_start"),
        parsing.season_end(c("season")).alias("season_end"),
        "game_type",
        "game_datetime_utc",
        "away_team_id",
        "home_team_id",
        "away_team_goals",
        "home_team_goals",
        parsing.winning_team(c("game_outcome")).alias("winning_team"),
        parsing.win_type(c("game_outcome")).alias("win_type"),
        parsing.normalize_rink_side(c("home_rink_side_start")).alias("home_rink_side_start"),
        "venue",
        parsing.blank_placeholder_link(c("venue_api_link")).alias("venue_api_link"),
        "venue_time_zone_id",
        "venue_time_zone_offset",
        "venue_time_zone_label",
        *keep,
    )


GAME_KEY = "_game_key"


def latest_game_records(converted: DataFrame, key: str = "game_id") -> DataFrame:
    """One converted game record per ``key``: the latest start, a NULL start ranking first.

    Among records tied on the start, the largest remaining columns win, so
    merging stored records with new ones in any grouping gives the same
    survivor as one pass over all of them.
    """
    return dedup.latest_per_key(converted, [key], "game_datetime_utc")


def cleaned_game(raw_game: DataFrame) -> DataFrame:
    """One row per game id text: its latest record (a NULL start ranks first), parsed."""
    converted = convert_game(src_game(raw_game.withColumn(GAME_KEY, c("game_id"))), keep=[GAME_KEY])
    return latest_game_records(converted, GAME_KEY).drop(GAME_KEY)


def convert_stat_line(src: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed columns of one skater stat line (after renaming), in output order.

    Columns named in ``keep`` are passed through after the typed ones.
    """
    return src.select(
        parsing.parse_id(c("game_id")).alias("game_id"),
        parsing.parse_id(c("player_id")).alias("player_id"),
        parsing.parse_id(c("team_id")).alias("team_id"),
        "time_on_ice",
        "assists",
        "goals",
        "shots_on_goal",
        parsing.sentinel_to_int(c("hits")).alias("hits"),
        "power_play_goals",
        "power_play_assists",
        "penalty_minutes",
        "face_off_wins",
        "face_off_taken",
        parsing.sentinel_to_int(c("takeaways")).alias("takeaways"),
        parsing.sentinel_to_int(c("giveaways")).alias("giveaways"),
        "short_handed_goals",
        "short_handed_assists",
        parsing.sentinel_to_int(c("blocked_shots")).alias("blocked_shots"),
        "plus_minus_rating",
        "even_time_on_ice",
        "short_handed_time_on_ice",
        "power_play_time_on_ice",
        *keep,
    )


STAT_LINE_KEYS = ("game_id", "player_id", "team_id")


def deduplicated_stat_lines(raw_stats: DataFrame) -> DataFrame:
    """One raw line per raw text key (game, player, team); NULL keys group together."""
    return dedup.drop_repeats(raw_stats, list(STAT_LINE_KEYS))


def cleaned_game_skater_stats(raw_stats: DataFrame) -> DataFrame:
    """Deduplicate on raw keys, parse ids and counts, keep lines passing all ten rules."""
    converted = convert_stat_line(src_game_skater_stats(deduplicated_stat_lines(raw_stats)))
    return filter_valid_stat_lines(converted)


def convert_player(src: DataFrame) -> DataFrame:
    """Typed columns of one player profile (after renaming), in output order."""
    weight = parsing.sentinel_to_int(c("weight_pounds"))
    return src.select(
        c("player_id").cast("bigint").alias("player_id"),
        "first_name",
        "last_name",
        parsing.null_if_sentinel(c("nationality")).alias("nationality"),
        "birth_city",
        "primary_position",
        "birth_date",
        parsing.null_if_sentinel(c("birth_state_province")).alias("birth_state_province"),
        parsing.height_feet(c("height_inches")).alias("height_feet"),
        parsing.height_inches(c("height_inches")).alias("height_inches"),
        weight.alias("weight_pounds"),
        parsing.pounds_to_kg(weight).alias("weight_kilograms"),
        parsing.null_if_sentinel(c("shoots_or_catches_side")).alias("shoots_or_catches_side"),
    )


def cleaned_player_info(raw_players: DataFrame) -> DataFrame:
    """One row per player id: the record with the earliest birth date (NULL last), parsed."""
    earliest = dedup.earliest_per_key(raw_players, ["player_id"], "birth_date")
    return convert_player(src_player_info(earliest))


def cleaned_team_info(raw_teams: DataFrame) -> DataFrame:
    """Typed, renamed team list ordered by team id; not deduplicated.

    The few teams make up one partition, so a stored copy is one file, in order.
    """
    src = src_team_info(raw_teams)
    return src.select(
        c("team_id").cast("bigint").alias("team_id"),
        c("franchise_id").cast("bigint").alias("franchise_id"),
        "team_location",
        "team_nickname",
        "team_abbreviation",
        "team_api_link",
    ).orderBy("team_id").coalesce(1)


# ---------------------------------------------------------------- dimensions


def dim_game(cleaned: DataFrame) -> DataFrame:
    ts = c("game_datetime_utc")
    return cleaned.select(
        "game_id",
        "season_start",
        "season_end",
        labels.game_type_label(c("game_type")).alias("game_type"),
        F.year(ts).cast("bigint").alias("game_year"),
        F.month(ts).cast("bigint").alias("game_month"),
        F.dayofmonth(ts).cast("bigint").alias("game_day"),
        labels.weekday_name(ts).alias("day_of_week"),
        "away_team_id",
        "home_team_id",
        "away_team_goals",
        "home_team_goals",
        "winning_team",
        labels.win_type_label(c("win_type")).alias("win_type"),
        "home_rink_side_start",
        "venue",
        "venue_time_zone_id",
        "venue_time_zone_offset",
        "venue_time_zone_label",
    )


def dim_player(cleaned: DataFrame, countries: DataFrame, states: DataFrame) -> DataFrame:
    """Players with title-cased names, country and state names, position labels."""
    country = countries.select(c("code").alias("_country_code"), c("country").alias("country_of_origin"))
    state = states.select(c("abbr").alias("_state_code"), c("state").alias("country_state"))
    joined = joins.lookup_join(cleaned, country, c("nationality") == c("_country_code"))
    joined = joins.lookup_join(joined, state, c("birth_state_province") == c("_state_code"))
    return joined.select(
        "player_id",
        labels.full_name(c("first_name"), c("last_name")).alias("full_name"),
        "country_of_origin",
        "birth_city",
        "country_state",
        "birth_date",
        labels.position_label(c("primary_position")).alias("primary_position"),
        "height_feet",
        "height_inches",
        "weight_pounds",
        c("shoots_or_catches_side").alias("handedness"),
    )


def dim_team(cleaned: DataFrame, logos: DataFrame) -> DataFrame:
    """Teams with display name and logo URL from the logo list (NULL when missing)."""
    logo = logos.select(c("id").alias("_logo_id"), "team_name", "team_pic_url")
    joined = joins.lookup_join(cleaned, logo, c("team_id") == c("_logo_id"))
    return joined.select("team_id", "franchise_id", "team_name", "team_pic_url", "team_abbreviation")


# ---------------------------------------------------------------- fact and season


FACT_COLUMNS = (
    "skater_game_fact_id",
    "player_id",
    "game_id",
    "team_id",
    "goals",
    "assists",
    "shots_on_goal",
    "time_on_ice",
    "scoring_efficiency_percentage",
    "goals_per_minute",
    "assists_per_minute",
    "face_off_wins",
    "face_off_taken",
    "face_off_win_percentage",
    "takeaways",
    "giveaways",
    "plus_minus_rating",
    "hits",
    "blocked_shots",
    "hits_per_minute",
    "power_play_goals",
    "power_play_assists",
    "power_play_time_on_ice",
    "short_handed_goals",
    "short_handed_assists",
    "short_handed_time_on_ice",
    "power_play_points_per_minute",
    "short_handed_points_per_minute",
)


def fct_player_game_stats(cleaned_stats: DataFrame, teams: DataFrame) -> DataFrame:
    """Valid stat lines of known teams, with a surrogate key and per-game rates."""
    return stat_line_facts(joins.keep_known(cleaned_stats, teams, "team_id"))


def stat_line_facts(cleaned_stats: DataFrame) -> DataFrame:
    """The columns of the fact table for every given line."""
    keyed = cleaned_stats.withColumns(
        {
            "skater_game_fact_id": surrogate_key(c("player_id"), c("game_id"), c("team_id")),
            "scoring_efficiency_percentage": guarded_percentage(c("goals"), c("shots_on_goal")),
            "face_off_win_percentage": guarded_percentage(c("face_off_wins"), c("face_off_taken")),
        }
    )
    pp_points = c("power_play_goals") + c("power_play_assists")
    sh_points = c("short_handed_goals") + c("short_handed_assists")
    rated = with_rates(
        keyed,
        [
            Rate("goals_per_minute", c("goals"), "time_on_ice", 2),
            Rate("assists_per_minute", c("assists"), "time_on_ice", 2),
            Rate("hits_per_minute", c("hits"), "time_on_ice", 2),
            Rate("power_play_points_per_minute", pp_points, "power_play_time_on_ice", 1),
            Rate("short_handed_points_per_minute", sh_points, "short_handed_time_on_ice", 1),
        ],
    )
    return rated.select(*FACT_COLUMNS)


def season_facts(facts: DataFrame, games: DataFrame, teams: DataFrame) -> DataFrame:
    """Facts with their season; facts of unknown games or teams drop (inner joins)."""
    with_season = facts.join(games.select("game_id", "season_start"), "game_id", "inner")
    return with_season.join(teams.select("team_id"), "team_id", "inner")


def agg_player_season_stats(facts: DataFrame, games: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per (player, team, season): games, totals and per-60 rates.

    Every game type counts, and a player traded mid-season has one row per team.
    """
    return aggregate.season_stats(season_facts(facts, games, teams))


def leaderboard_season_level_stats(season: DataFrame, **thresholds) -> DataFrame:
    """Season rows of regular, productive skaters, judged per team row."""
    return season.where(aggregate.qualifies(**thresholds))
