-- Logo URL of team 6.
WITH teams AS (
    SELECT CAST(NULLIF(NULLIF(team_id, 'NA'), '') AS BIGINT) AS team_id FROM raw_team_info
)
SELECT l.team_pic_url
FROM teams t
LEFT JOIN team_logos l ON t.team_id = l.id
WHERE t.team_id = 6
