-- Games whose home and away team are the same.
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
)
SELECT game_id, home_team_id AS team_id FROM cleaned_game WHERE away_team_id = home_team_id
