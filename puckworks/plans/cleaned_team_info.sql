-- Typed, renamed team list; not deduplicated.
SELECT
    CAST(NULLIF(NULLIF(team_id, 'NA'), '') AS BIGINT) AS team_id,
    CAST(franchise_id AS BIGINT) AS franchise_id,
    NULLIF(NULLIF(short_name, 'NA'), '') AS team_location,
    NULLIF(NULLIF(team_name, 'NA'), '') AS team_nickname,
    NULLIF(NULLIF(abbreviation, 'NA'), '') AS team_abbreviation,
    NULLIF(NULLIF(link, 'NA'), '') AS team_api_link
FROM raw_team_info
ORDER BY team_id
