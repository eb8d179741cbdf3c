"""Declared schemas of the raw exports, the lookup lists and the picture table.

Raw tables are always read with these schemas, never an inferred one, so a
file whose values do not fit a column fails the load instead of silently
changing a type. Column order matters: CSV exports are positional.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_GAME_SKATER_STATS = _struct(
    ("game_id", _S),
    ("player_id", _S),
    ("team_id", _S),
    ("time_on_ice", _L),
    ("assists", _L),
    ("goals", _L),
    ("shots", _L),
    ("hits", _S),
    ("power_play_goals", _L),
    ("power_play_assists", _L),
    ("penalty_minutes", _L),
    ("face_off_wins", _L),
    ("face_off_taken", _L),
    ("takeaways", _S),
    ("giveaways", _S),
    ("short_handed_goals", _L),
    ("short_handed_assists", _L),
    ("blocked", _S),
    ("plusminus", _L),
    ("even_time_on_ice", _L),
    ("short_handed_time_on_ice", _L),
    ("power_play_time_on_ice", _L),
)

RAW_GAME = _struct(
    ("game_id", _S),
    ("season", _S),
    ("type", _S),
    ("date_time_gmt", _TS),
    ("away_team_id", _L),
    ("home_team_id", _L),
    ("away_goals", _L),
    ("home_goals", _L),
    ("outcome", _S),
    ("home_rink_side_start", _S),
    ("venue", _S),
    ("venue_link", _S),
    ("venue_time_zone_id", _S),
    ("venue_time_zone_offset", _L),
    ("venue_time_zone_tz", _S),
)

RAW_PLAYER_INFO = _struct(
    ("player_id", _S),
    ("first_name", _S),
    ("last_name", _S),
    ("nationality", _S),
    ("birth_city", _S),
    ("primary_position", _S),
    ("birth_date", _TS),
    ("birth_state_province", _S),
    ("height", _S),
    ("height_cm", _S),
    ("weight", _S),
    ("shoots_catches", _S),
)

RAW_TEAM_INFO = _struct(
    ("team_id", _S),
    ("franchise_id", _L),
    ("short_name", _S),
    ("team_name", _S),
    ("abbreviation", _S),
    ("link", _S),
)

PLAYER_JSON = _struct(
    ("file_name", _S),
    ("fetched_at", _TS),
    ("payload", _S),
)

# The three keys read from each fetched player file; every other key is ignored.
PICTURE_PAYLOAD = _struct(
    ("playerId", _S),
    ("headshot", _S),
    ("heroImage", _S),
)

PLAYER_PICS = _struct(
    ("player_id", _S),
    ("headshot", _S),
    ("heroimage", _S),
)

COUNTRY_MAPPING = _struct(("code", _S), ("country", _S))
STATE_MAPPING = _struct(("abbr", _S), ("state", _S))
TEAM_LOGOS = _struct(("id", _L), ("team_name", _S), ("team_pic_url", _S))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_game_skater_stats": RAW_GAME_SKATER_STATS,
    "raw_game": RAW_GAME,
    "raw_player_info": RAW_PLAYER_INFO,
    "raw_team_info": RAW_TEAM_INFO,
    "player_json": PLAYER_JSON,
}

LOOKUP_SCHEMAS: dict[str, T.StructType] = {
    "country_mapping": COUNTRY_MAPPING,
    "state_mapping": STATE_MAPPING,
    "team_logos": TEAM_LOGOS,
}


def text_columns(schema: T.StructType) -> list[str]:
    """Names of the string columns of a schema, in order."""
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
