-- Franchises held by more than one team row.
SELECT CAST(franchise_id AS BIGINT) AS franchise_id, CAST(count(*) AS BIGINT) AS team_count
FROM raw_team_info
WHERE franchise_id IS NOT NULL
GROUP BY franchise_id
HAVING count(*) > 1
