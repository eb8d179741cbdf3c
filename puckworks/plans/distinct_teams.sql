-- Distinct team display names, NULL included once.
WITH teams AS (
    SELECT CAST(NULLIF(NULLIF(team_id, 'NA'), '') AS BIGINT) AS team_id FROM raw_team_info
)
SELECT DISTINCT l.team_name
FROM teams t
LEFT JOIN team_logos l ON t.team_id = l.id
