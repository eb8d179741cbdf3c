-- Earliest profile per player id (NULL dates last), parsed.
WITH raw_players AS (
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
SELECT * FROM cleaned_player_info
