-- Values outside their inclusive ranges, with counts and severity.
WITH cleaned_game AS (
WITH src AS (
    SELECT
        NULLIF(NULLIF(game_id, 'NA'), '') AS game_key,
        CAST(NULLIF(NULLIF(game_id, 'NA'), '') AS BIGINT) AS game_id,
        CAST(left(NULLIF(NULLIF(season, 'NA'), ''), 4) AS BIGINT) AS season_start,
        CAST(right(NULLIF(NULLIF(season, 'NA'), ''), 4) AS BIGINT) AS season_end,
        NULLIF(NULLIF(type, 'NA'), '') AS game_type,
        date_time_gmt AS game_datetime_utc,
        away_team_id,
        home_team_id,
        away_goals AS away_team_goals,
        home_goals AS home_team_goals,
        CASE WHEN split_part(NULLIF(NULLIF(outcome, 'NA'), ''), ' ', 1) = 'tbc' THEN NULL
             ELSE split_part(NULLIF(NULLIF(outcome, 'NA'), ''), ' ', 1) END AS winning_team,
        CASE WHEN split_part(NULLIF(NULLIF(outcome, 'NA'), ''), ' ', 3) = 'tbc' THEN NULL
             ELSE split_part(NULLIF(NULLIF(outcome, 'NA'), ''), ' ', 3) END AS win_type,
        upper(NULLIF(NULLIF(home_rink_side_start, 'NA'), '')) AS home_rink_side_start,
        NULLIF(NULLIF(venue, 'NA'), '') AS venue,
        CASE WHEN NULLIF(NULLIF(venue_link, 'NA'), '') = '/api/v1/venues/null' THEN ''
             ELSE NULLIF(NULLIF(venue_link, 'NA'), '') END AS venue_api_link,
        NULLIF(NULLIF(venue_time_zone_id, 'NA'), '') AS venue_time_zone_id,
        venue_time_zone_offset,
        NULLIF(NULLIF(venue_time_zone_tz, 'NA'), '') AS venue_time_zone_label
    FROM raw_game
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY game_key
        ORDER BY game_datetime_utc IS NULL DESC, game_datetime_utc DESC,
                 game_id DESC NULLS LAST, season_start DESC NULLS LAST, season_end DESC NULLS LAST,
                 game_type DESC NULLS LAST, game_datetime_utc DESC NULLS LAST, away_team_id DESC NULLS LAST,
                 home_team_id DESC NULLS LAST, away_team_goals DESC NULLS LAST, home_team_goals DESC NULLS LAST,
                 winning_team DESC NULLS LAST, win_type DESC NULLS LAST, home_rink_side_start DESC NULLS LAST,
                 venue DESC NULLS LAST, venue_api_link DESC NULLS LAST, venue_time_zone_id DESC NULLS LAST,
                 venue_time_zone_offset DESC NULLS LAST, venue_time_zone_label DESC NULLS LAST
    ) AS rn
    FROM src
)
SELECT game_id, season_start, season_end, game_type, game_datetime_utc, away_team_id, home_team_id,
       away_team_goals, home_team_goals, winning_team, win_type, home_rink_side_start, venue,
       venue_api_link, venue_time_zone_id, venue_time_zone_offset, venue_time_zone_label
FROM ranked
WHERE rn = 1
),
raw_players AS (
    SELECT NULLIF(NULLIF(player_id, 'NA'), '') AS player_id, NULLIF(NULLIF(first_name, 'NA'), '') AS first_name, NULLIF(NULLIF(last_name, 'NA'), '') AS last_name, NULLIF(NULLIF(nationality, 'NA'), '') AS nationality, NULLIF(NULLIF(birth_city, 'NA'), '') AS birth_city, NULLIF(NULLIF(primary_position, 'NA'), '') AS primary_position, birth_date AS birth_date, NULLIF(NULLIF(birth_state_province, 'NA'), '') AS birth_state_province, NULLIF(NULLIF(height, 'NA'), '') AS height, NULLIF(NULLIF(height_cm, 'NA'), '') AS height_cm, NULLIF(NULLIF(weight, 'NA'), '') AS weight, NULLIF(NULLIF(shoots_catches, 'NA'), '') AS shoots_catches
    FROM raw_player_info
), earliest AS (
    SELECT *, row_number() OVER (
        PARTITION BY player_id
        ORDER BY birth_date IS NULL, birth_date, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, nationality ASC NULLS FIRST, birth_city ASC NULLS FIRST, primary_position ASC NULLS FIRST, birth_date ASC NULLS FIRST, birth_state_province ASC NULLS FIRST, height ASC NULLS FIRST, height_cm ASC NULLS FIRST, weight ASC NULLS FIRST, shoots_catches ASC NULLS FIRST
    ) AS rn
    FROM raw_players
), cleaned_player_info AS (
    SELECT
        CAST(player_id AS BIGINT) AS player_id,
        first_name, last_name, nationality, birth_city, primary_position, birth_date, birth_state_province,
        TRY_CAST(regexp_extract(height, '^(\d+)''', 1) AS BIGINT) AS height_feet,
        TRY_CAST(regexp_extract(height, '^\S+ (\d+)', 1) AS BIGINT) AS height_inches,
        CAST(weight AS BIGINT) AS weight_pounds,
        CAST(round(CAST(weight AS BIGINT) * 0.453592, 1) AS DOUBLE) AS weight_kilograms,
        shoots_catches AS shoots_or_catches_side
    FROM earliest
    WHERE rn = 1
)
SELECT 'cleaned_game' AS table_name, 'season_start' AS column_name, season_start AS value, count(*) AS occurrences, 'error' AS severity FROM cleaned_game WHERE season_start NOT BETWEEN 2000 AND 2020 GROUP BY season_start
UNION ALL SELECT 'cleaned_player_info', 'height_feet', height_feet, count(*), 'warn' FROM cleaned_player_info WHERE height_feet NOT BETWEEN 4 AND 8 GROUP BY height_feet
UNION ALL SELECT 'cleaned_player_info', 'height_inches', height_inches, count(*), 'warn' FROM cleaned_player_info WHERE height_inches NOT BETWEEN 0 AND 11 GROUP BY height_inches
UNION ALL SELECT 'cleaned_player_info', 'weight_pounds', weight_pounds, count(*), 'warn' FROM cleaned_player_info WHERE weight_pounds NOT BETWEEN 100 AND 400 GROUP BY weight_pounds
