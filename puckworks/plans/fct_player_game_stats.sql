-- Skater-game facts of known teams with exact half-up rates.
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
)
SELECT * FROM fct_player_game_stats
