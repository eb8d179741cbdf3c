-- Teams with display name and logo from the logo list.
WITH teams AS (
    SELECT
        CAST(NULLIF(NULLIF(team_id, 'NA'), '') AS BIGINT) AS team_id,
        CAST(franchise_id AS BIGINT) AS franchise_id,
        NULLIF(NULLIF(abbreviation, 'NA'), '') AS team_abbreviation
    FROM raw_team_info
)
SELECT t.team_id, t.franchise_id, l.team_name, l.team_pic_url, t.team_abbreviation
FROM teams t
LEFT JOIN team_logos l ON t.team_id = l.id
