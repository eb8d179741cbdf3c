-- One raw line per raw key (smallest remaining columns), parsed, passing all ten rules.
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
)
SELECT * FROM cleaned_game_skater_stats
