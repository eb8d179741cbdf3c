-- Season totals and exact per-60 rates per player, team and season.
WITH raw_stats AS (
    SELECT NULLIF(NULLIF(game_id, 'NA'), '') AS game_id, NULLIF(NULLIF(player_id, 'NA'), '') AS player_id, NULLIF(NULLIF(team_id, 'NA'), '') AS team_id,
           time_on_ice AS time_on_ice, assists AS assists, goals AS goals, shots AS shots, NULLIF(NULLIF(hits, 'NA'), '') AS hits, power_play_goals AS power_play_goals, power_play_assists AS power_play_assists, penalty_minutes AS penalty_minutes, face_off_wins AS face_off_wins, face_off_taken AS face_off_taken, NULLIF(NULLIF(takeaways, 'NA'), '') AS takeaways, NULLIF(NULLIF(giveaways, 'NA'), '') AS giveaways, short_handed_goals AS short_handed_goals, short_handed_assists AS short_handed_assists, NULLIF(NULLIF(blocked, 'NA'), '') AS blocked, plusminus AS plusminus, even_time_on_ice AS even_time_on_ice, short_handed_time_on_ice AS short_handed_time_on_ice, power_play_time_on_ice AS power_play_time_on_ice
    FROM raw_game_skater_stats
), first_line AS (
    SELECT *, row_number() OVER (
        PARTITION BY game_id, player_id, team_id
        ORDER BY time_on_ice ASC NULLS FIRST, assists ASC NULLS FIRST, goals ASC NULLS FIRST, shots ASC NULLS FIRST, hits ASC NULLS FIRST, power_play_goals ASC NULLS FIRST, power_play_assists ASC NULLS FIRST, penalty_minutes ASC NULLS FIRST, face_off_wins ASC NULLS FIRST, face_off_taken ASC NULLS FIRST, takeaways ASC NULLS FIRST, giveaways ASC NULLS FIRST, short_handed_goals ASC NULLS FIRST, short_handed_assists ASC NULLS FIRST, blocked ASC NULLS FIRST, plusminus ASC NULLS FIRST, even_time_on_ice ASC NULLS FIRST, short_handed_time_on_ice ASC NULLS FIRST, power_play_time_on_ice ASC NULLS FIRST
    ) AS rn
    FROM raw_stats
), converted AS (
    SELECT
        CAST(replace(game_id, '"', '') AS BIGINT) AS game_id,
        CAST(replace(player_id, '"', '') AS BIGINT) AS player_id,
        CAST(replace(team_id, '"', '') AS BIGINT) AS team_id,
        time_on_ice, assists, goals, shots AS shots_on_goal,
        CAST(hits AS BIGINT) AS hits,
        power_play_goals, power_play_assists, penalty_minutes, face_off_wins, face_off_taken,
        CAST(takeaways AS BIGINT) AS takeaways, CAST(giveaways AS BIGINT) AS giveaways,
        short_handed_goals, short_handed_assists,
        CAST(blocked AS BIGINT) AS blocked_shots,
        plusminus AS plus_minus_rating,
        even_time_on_ice, short_handed_time_on_ice, power_play_time_on_ice
    FROM first_line
    WHERE rn = 1
), cleaned_game_skater_stats AS (
    SELECT * FROM converted
    WHERE coalesce(time_on_ice BETWEEN 0 AND 3900, false)
      AND coalesce(time_on_ice + penalty_minutes * 60 <= 3900, false)
      AND coalesce(face_off_taken <= 42, false)
      AND coalesce(power_play_goals <= goals, false)
      AND coalesce(short_handed_goals <= goals, false)
      AND coalesce(power_play_assists <= assists, false)
      AND coalesce(short_handed_assists <= assists, false)
      AND coalesce(even_time_on_ice <= time_on_ice, false)
      AND coalesce(short_handed_time_on_ice <= time_on_ice, false)
      AND coalesce(power_play_time_on_ice <= time_on_ice, false)
),
dim_team AS (
    SELECT t.team_id, t.franchise_id, l.team_name, l.team_pic_url, t.team_abbreviation
    FROM (
        SELECT CAST(NULLIF(NULLIF(team_id, 'NA'), '') AS BIGINT) AS team_id, CAST(franchise_id AS BIGINT) AS franchise_id,
               NULLIF(NULLIF(abbreviation, 'NA'), '') AS team_abbreviation
        FROM raw_team_info
    ) t
    LEFT JOIN team_logos l ON t.team_id = l.id
),
known AS (
    SELECT * FROM cleaned_game_skater_stats WHERE team_id IN (SELECT team_id FROM dim_team)
), fact_minutes AS (
    SELECT *,
        (CASE WHEN (CAST(CASE WHEN time_on_ice = 0 THEN 1 ELSE time_on_ice END AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(CASE WHEN time_on_ice = 0 THEN 1 ELSE time_on_ice END AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(CASE WHEN time_on_ice = 0 THEN 1 ELSE time_on_ice END AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) AS m_toi,
        (CASE WHEN (CAST(CASE WHEN power_play_time_on_ice = 0 THEN 1 ELSE power_play_time_on_ice END AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(CASE WHEN power_play_time_on_ice = 0 THEN 1 ELSE power_play_time_on_ice END AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(CASE WHEN power_play_time_on_ice = 0 THEN 1 ELSE power_play_time_on_ice END AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) AS m_pp,
        (CASE WHEN (CAST(CASE WHEN short_handed_time_on_ice = 0 THEN 1 ELSE short_handed_time_on_ice END AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(CASE WHEN short_handed_time_on_ice = 0 THEN 1 ELSE short_handed_time_on_ice END AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(CASE WHEN short_handed_time_on_ice = 0 THEN 1 ELSE short_handed_time_on_ice END AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) AS m_sh
    FROM known
), fact_quotients AS (
    SELECT *,
        (CASE WHEN (CAST(goals AS HUGEINT) * 1000000000000) * SIGN(m_toi) >= 0 THEN (2 * ABS(CAST(goals AS HUGEINT) * 1000000000000) + ABS(m_toi)) // (2 * ABS(m_toi)) ELSE -((2 * ABS(CAST(goals AS HUGEINT) * 1000000000000) + ABS(m_toi)) // (2 * ABS(m_toi))) END) AS q_goals_per_minute, (CASE WHEN (CAST(assists AS HUGEINT) * 1000000000000) * SIGN(m_toi) >= 0 THEN (2 * ABS(CAST(assists AS HUGEINT) * 1000000000000) + ABS(m_toi)) // (2 * ABS(m_toi)) ELSE -((2 * ABS(CAST(assists AS HUGEINT) * 1000000000000) + ABS(m_toi)) // (2 * ABS(m_toi))) END) AS q_assists_per_minute, (CASE WHEN (CAST(hits AS HUGEINT) * 1000000000000) * SIGN(m_toi) >= 0 THEN (2 * ABS(CAST(hits AS HUGEINT) * 1000000000000) + ABS(m_toi)) // (2 * ABS(m_toi)) ELSE -((2 * ABS(CAST(hits AS HUGEINT) * 1000000000000) + ABS(m_toi)) // (2 * ABS(m_toi))) END) AS q_hits_per_minute, (CASE WHEN (CAST((power_play_goals + power_play_assists) AS HUGEINT) * 1000000000000) * SIGN(m_pp) >= 0 THEN (2 * ABS(CAST((power_play_goals + power_play_assists) AS HUGEINT) * 1000000000000) + ABS(m_pp)) // (2 * ABS(m_pp)) ELSE -((2 * ABS(CAST((power_play_goals + power_play_assists) AS HUGEINT) * 1000000000000) + ABS(m_pp)) // (2 * ABS(m_pp))) END) AS q_power_play_points_per_minute, (CASE WHEN (CAST((short_handed_goals + short_handed_assists) AS HUGEINT) * 1000000000000) * SIGN(m_sh) >= 0 THEN (2 * ABS(CAST((short_handed_goals + short_handed_assists) AS HUGEINT) * 1000000000000) + ABS(m_sh)) // (2 * ABS(m_sh)) ELSE -((2 * ABS(CAST((short_handed_goals + short_handed_assists) AS HUGEINT) * 1000000000000) + ABS(m_sh)) // (2 * ABS(m_sh))) END) AS q_short_handed_points_per_minute
    FROM fact_minutes
), fct_player_game_stats AS (
    SELECT
        md5(concat_ws('-', coalesce(CAST(player_id AS VARCHAR), '_null_'), coalesce(CAST(game_id AS VARCHAR), '_null_'),
                      coalesce(CAST(team_id AS VARCHAR), '_null_'))) AS skater_game_fact_id,
        player_id, game_id, team_id, goals, assists, shots_on_goal, time_on_ice,
        round(CAST(goals AS DOUBLE) * 100 / CASE WHEN shots_on_goal = 0 THEN 1 ELSE shots_on_goal END, 2) AS scoring_efficiency_percentage,
        CAST((CASE WHEN (q_goals_per_minute) * SIGN(10000) >= 0 THEN (2 * ABS(q_goals_per_minute) + ABS(10000)) // (2 * ABS(10000)) ELSE -((2 * ABS(q_goals_per_minute) + ABS(10000)) // (2 * ABS(10000))) END) AS DOUBLE) / 100.0 AS goals_per_minute,
        CAST((CASE WHEN (q_assists_per_minute) * SIGN(10000) >= 0 THEN (2 * ABS(q_assists_per_minute) + ABS(10000)) // (2 * ABS(10000)) ELSE -((2 * ABS(q_assists_per_minute) + ABS(10000)) // (2 * ABS(10000))) END) AS DOUBLE) / 100.0 AS assists_per_minute,
        face_off_wins, face_off_taken,
        round(CAST(face_off_wins AS DOUBLE) * 100 / CASE WHEN face_off_taken = 0 THEN 1 ELSE face_off_taken END, 2) AS face_off_win_percentage,
        takeaways, giveaways, plus_minus_rating, hits, blocked_shots,
        CAST((CASE WHEN (q_hits_per_minute) * SIGN(10000) >= 0 THEN (2 * ABS(q_hits_per_minute) + ABS(10000)) // (2 * ABS(10000)) ELSE -((2 * ABS(q_hits_per_minute) + ABS(10000)) // (2 * ABS(10000))) END) AS DOUBLE) / 100.0 AS hits_per_minute,
        power_play_goals, power_play_assists, power_play_time_on_ice,
        short_handed_goals, short_handed_assists, short_handed_time_on_ice,
        CAST((CASE WHEN (q_power_play_points_per_minute) * SIGN(100000) >= 0 THEN (2 * ABS(q_power_play_points_per_minute) + ABS(100000)) // (2 * ABS(100000)) ELSE -((2 * ABS(q_power_play_points_per_minute) + ABS(100000)) // (2 * ABS(100000))) END) AS DOUBLE) / 10.0 AS power_play_points_per_minute,
        CAST((CASE WHEN (q_short_handed_points_per_minute) * SIGN(100000) >= 0 THEN (2 * ABS(q_short_handed_points_per_minute) + ABS(100000)) // (2 * ABS(100000)) ELSE -((2 * ABS(q_short_handed_points_per_minute) + ABS(100000)) // (2 * ABS(100000))) END) AS DOUBLE) / 10.0 AS short_handed_points_per_minute
    FROM fact_quotients
),
cleaned_game AS (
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
dim_game AS (
    SELECT
        game_id, season_start, season_end,
        CASE game_type WHEN 'R' THEN 'Regular Season' WHEN 'P' THEN 'PlayOffs' WHEN 'A' THEN 'All-Star' END AS game_type,
        CAST(year(game_datetime_utc) AS BIGINT) AS game_year,
        CAST(month(game_datetime_utc) AS BIGINT) AS game_month,
        CAST(day(game_datetime_utc) AS BIGINT) AS game_day,
        dayname(game_datetime_utc) AS day_of_week,
        away_team_id, home_team_id, away_team_goals, home_team_goals, winning_team,
        CASE win_type WHEN 'REG' THEN 'Regular Time' WHEN 'OT' THEN 'OverTime' END AS win_type,
        home_rink_side_start, venue, venue_time_zone_id, venue_time_zone_offset, venue_time_zone_label
    FROM cleaned_game
),
season_sums AS (
    SELECT
        f.player_id, t.team_id, g.season_start,
        count(DISTINCT f.game_id) AS games_played,
        sum(f.goals) AS total_goals, sum(f.assists) AS total_assists, sum(f.goals + f.assists) AS total_points,
        sum(f.shots_on_goal) AS total_shots,
        sum(f.time_on_ice) AS s_toi,
        sum(f.face_off_wins) AS total_faceoff_wins, sum(f.face_off_taken) AS total_faceoffs,
        sum(f.hits) AS total_hits, sum(f.blocked_shots) AS total_blocked,
        sum(f.takeaways) AS total_takeaways, sum(f.giveaways) AS total_giveaways,
        sum(f.power_play_goals + f.power_play_assists) AS total_pp_points, sum(f.power_play_time_on_ice) AS s_pp,
        sum(f.short_handed_goals + f.short_handed_assists) AS total_sh_points, sum(f.short_handed_time_on_ice) AS s_sh
    FROM fct_player_game_stats f
    JOIN dim_game g ON f.game_id = g.game_id
    JOIN dim_team t ON f.team_id = t.team_id
    GROUP BY f.player_id, t.team_id, g.season_start
), season_quotients AS (
    SELECT *,
        (CASE WHEN (CAST(total_hits AS HUGEINT) * 60 * 1000000000000) * SIGN((CASE WHEN s_toi = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_toi AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END)) >= 0 THEN (2 * ABS(CAST(total_hits AS HUGEINT) * 60 * 1000000000000) + ABS((CASE WHEN s_toi = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_toi AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END))) // (2 * ABS((CASE WHEN s_toi = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_toi AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END))) ELSE -((2 * ABS(CAST(total_hits AS HUGEINT) * 60 * 1000000000000) + ABS((CASE WHEN s_toi = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_toi AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END))) // (2 * ABS((CASE WHEN s_toi = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_toi AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END)))) END) AS q_hits_per_60minute, (CASE WHEN (CAST(total_blocked AS HUGEINT) * 60 * 1000000000000) * SIGN((CASE WHEN s_toi = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_toi AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END)) >= 0 THEN (2 * ABS(CAST(total_blocked AS HUGEINT) * 60 * 1000000000000) + ABS((CASE WHEN s_toi = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_toi AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END))) // (2 * ABS((CASE WHEN s_toi = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_toi AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END))) ELSE -((2 * ABS(CAST(total_blocked AS HUGEINT) * 60 * 1000000000000) + ABS((CASE WHEN s_toi = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_toi AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END))) // (2 * ABS((CASE WHEN s_toi = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_toi AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END)))) END) AS q_blocked_shots_per_60minute, (CASE WHEN (CAST(total_goals AS HUGEINT) * 60 * 1000000000000) * SIGN((CASE WHEN s_toi = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_toi AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END)) >= 0 THEN (2 * ABS(CAST(total_goals AS HUGEINT) * 60 * 1000000000000) + ABS((CASE WHEN s_toi = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_toi AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END))) // (2 * ABS((CASE WHEN s_toi = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_toi AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END))) ELSE -((2 * ABS(CAST(total_goals AS HUGEINT) * 60 * 1000000000000) + ABS((CASE WHEN s_toi = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_toi AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END))) // (2 * ABS((CASE WHEN s_toi = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_toi AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END)))) END) AS q_goals_per_60minute, (CASE WHEN (CAST(total_assists AS HUGEINT) * 60 * 1000000000000) * SIGN((CASE WHEN s_toi = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_toi AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END)) >= 0 THEN (2 * ABS(CAST(total_assists AS HUGEINT) * 60 * 1000000000000) + ABS((CASE WHEN s_toi = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_toi AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END))) // (2 * ABS((CASE WHEN s_toi = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_toi AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END))) ELSE -((2 * ABS(CAST(total_assists AS HUGEINT) * 60 * 1000000000000) + ABS((CASE WHEN s_toi = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_toi AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END))) // (2 * ABS((CASE WHEN s_toi = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_toi AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END)))) END) AS q_assists_per_60minute, (CASE WHEN (CAST(total_takeaways AS HUGEINT) * 60 * 1000000000000) * SIGN((CASE WHEN s_toi = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_toi AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END)) >= 0 THEN (2 * ABS(CAST(total_takeaways AS HUGEINT) * 60 * 1000000000000) + ABS((CASE WHEN s_toi = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_toi AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END))) // (2 * ABS((CASE WHEN s_toi = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_toi AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END))) ELSE -((2 * ABS(CAST(total_takeaways AS HUGEINT) * 60 * 1000000000000) + ABS((CASE WHEN s_toi = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_toi AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END))) // (2 * ABS((CASE WHEN s_toi = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_toi AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END)))) END) AS q_takeaways_per_60mins, (CASE WHEN (CAST(total_giveaways AS HUGEINT) * 60 * 1000000000000) * SIGN((CASE WHEN s_toi = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_toi AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END)) >= 0 THEN (2 * ABS(CAST(total_giveaways AS HUGEINT) * 60 * 1000000000000) + ABS((CASE WHEN s_toi = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_toi AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END))) // (2 * ABS((CASE WHEN s_toi = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_toi AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END))) ELSE -((2 * ABS(CAST(total_giveaways AS HUGEINT) * 60 * 1000000000000) + ABS((CASE WHEN s_toi = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_toi AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END))) // (2 * ABS((CASE WHEN s_toi = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_toi AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_toi AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END)))) END) AS q_giveaways_per_60mins, (CASE WHEN (CAST(total_pp_points AS HUGEINT) * 60 * 1000000000000) * SIGN((CASE WHEN s_pp = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_pp AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_pp AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_pp AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END)) >= 0 THEN (2 * ABS(CAST(total_pp_points AS HUGEINT) * 60 * 1000000000000) + ABS((CASE WHEN s_pp = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_pp AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_pp AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_pp AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END))) // (2 * ABS((CASE WHEN s_pp = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_pp AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_pp AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_pp AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END))) ELSE -((2 * ABS(CAST(total_pp_points AS HUGEINT) * 60 * 1000000000000) + ABS((CASE WHEN s_pp = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_pp AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_pp AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_pp AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END))) // (2 * ABS((CASE WHEN s_pp = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_pp AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_pp AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_pp AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END)))) END) AS q_total_pp_points_per_60minute, (CASE WHEN (CAST(total_sh_points AS HUGEINT) * 60 * 1000000000000) * SIGN((CASE WHEN s_sh = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_sh AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_sh AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_sh AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END)) >= 0 THEN (2 * ABS(CAST(total_sh_points AS HUGEINT) * 60 * 1000000000000) + ABS((CASE WHEN s_sh = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_sh AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_sh AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_sh AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END))) // (2 * ABS((CASE WHEN s_sh = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_sh AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_sh AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_sh AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END))) ELSE -((2 * ABS(CAST(total_sh_points AS HUGEINT) * 60 * 1000000000000) + ABS((CASE WHEN s_sh = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_sh AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_sh AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_sh AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END))) // (2 * ABS((CASE WHEN s_sh = 0 THEN CAST(1000000 AS HUGEINT) ELSE (CASE WHEN (CAST(s_sh AS HUGEINT) * 1000000) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_sh AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_sh AS HUGEINT) * 1000000) + ABS(60)) // (2 * ABS(60))) END) END)))) END) AS q_total_sh_points_per_60minute
    FROM season_sums
), agg_player_season_stats AS (
    SELECT
        player_id, team_id, season_start,
        CAST(games_played AS BIGINT) AS games_played,
        CAST(total_goals AS BIGINT) AS total_goals, CAST(total_assists AS BIGINT) AS total_assists,
        CAST(total_points AS BIGINT) AS total_points, CAST(total_shots AS BIGINT) AS total_shots,
        CAST((CASE WHEN (CAST(s_toi AS HUGEINT)) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_toi AS HUGEINT)) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_toi AS HUGEINT)) + ABS(60)) // (2 * ABS(60))) END) AS BIGINT) AS total_toi_min,
        CAST(total_faceoff_wins AS BIGINT) AS total_faceoff_wins, CAST(total_faceoffs AS BIGINT) AS total_faceoffs,
        CAST(total_hits AS BIGINT) AS total_hits, CAST(total_blocked AS BIGINT) AS total_blocked,
        CAST(total_takeaways AS BIGINT) AS total_takeaways, CAST(total_giveaways AS BIGINT) AS total_giveaways,
        coalesce(CAST((CASE WHEN (q_hits_per_60minute) * SIGN(10000) >= 0 THEN (2 * ABS(q_hits_per_60minute) + ABS(10000)) // (2 * ABS(10000)) ELSE -((2 * ABS(q_hits_per_60minute) + ABS(10000)) // (2 * ABS(10000))) END) AS DOUBLE) / 100.0, 0.0) AS hits_per_60minute, coalesce(CAST((CASE WHEN (q_blocked_shots_per_60minute) * SIGN(10000) >= 0 THEN (2 * ABS(q_blocked_shots_per_60minute) + ABS(10000)) // (2 * ABS(10000)) ELSE -((2 * ABS(q_blocked_shots_per_60minute) + ABS(10000)) // (2 * ABS(10000))) END) AS DOUBLE) / 100.0, 0.0) AS blocked_shots_per_60minute, CAST((CASE WHEN (q_goals_per_60minute) * SIGN(10000) >= 0 THEN (2 * ABS(q_goals_per_60minute) + ABS(10000)) // (2 * ABS(10000)) ELSE -((2 * ABS(q_goals_per_60minute) + ABS(10000)) // (2 * ABS(10000))) END) AS DOUBLE) / 100.0 AS goals_per_60minute, CAST((CASE WHEN (q_assists_per_60minute) * SIGN(10000) >= 0 THEN (2 * ABS(q_assists_per_60minute) + ABS(10000)) // (2 * ABS(10000)) ELSE -((2 * ABS(q_assists_per_60minute) + ABS(10000)) // (2 * ABS(10000))) END) AS DOUBLE) / 100.0 AS assists_per_60minute, coalesce(CAST((CASE WHEN (q_takeaways_per_60mins) * SIGN(10000) >= 0 THEN (2 * ABS(q_takeaways_per_60mins) + ABS(10000)) // (2 * ABS(10000)) ELSE -((2 * ABS(q_takeaways_per_60mins) + ABS(10000)) // (2 * ABS(10000))) END) AS DOUBLE) / 100.0, 0.0) AS takeaways_per_60mins, coalesce(CAST((CASE WHEN (q_giveaways_per_60mins) * SIGN(10000) >= 0 THEN (2 * ABS(q_giveaways_per_60mins) + ABS(10000)) // (2 * ABS(10000)) ELSE -((2 * ABS(q_giveaways_per_60mins) + ABS(10000)) // (2 * ABS(10000))) END) AS DOUBLE) / 100.0, 0.0) AS giveaways_per_60mins,
        CAST(total_pp_points AS BIGINT) AS total_pp_points,
        CAST((CASE WHEN (CAST(s_pp AS HUGEINT)) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_pp AS HUGEINT)) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_pp AS HUGEINT)) + ABS(60)) // (2 * ABS(60))) END) AS BIGINT) AS total_pp_minutes,
        CAST((CASE WHEN (q_total_pp_points_per_60minute) * SIGN(10000) >= 0 THEN (2 * ABS(q_total_pp_points_per_60minute) + ABS(10000)) // (2 * ABS(10000)) ELSE -((2 * ABS(q_total_pp_points_per_60minute) + ABS(10000)) // (2 * ABS(10000))) END) AS DOUBLE) / 100.0 AS total_pp_points_per_60minute,
        CAST(total_sh_points AS BIGINT) AS total_sh_points,
        CAST((CASE WHEN (CAST(s_sh AS HUGEINT)) * SIGN(60) >= 0 THEN (2 * ABS(CAST(s_sh AS HUGEINT)) + ABS(60)) // (2 * ABS(60)) ELSE -((2 * ABS(CAST(s_sh AS HUGEINT)) + ABS(60)) // (2 * ABS(60))) END) AS BIGINT) AS total_sh_minutes,
        CAST((CASE WHEN (q_total_sh_points_per_60minute) * SIGN(10000) >= 0 THEN (2 * ABS(q_total_sh_points_per_60minute) + ABS(10000)) // (2 * ABS(10000)) ELSE -((2 * ABS(q_total_sh_points_per_60minute) + ABS(10000)) // (2 * ABS(10000))) END) AS DOUBLE) / 100.0 AS total_sh_points_per_60minute
    FROM season_quotients
)
SELECT * FROM agg_player_season_stats
