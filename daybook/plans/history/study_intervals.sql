WITH described AS (
    SELECT *, to_json([
        nullif(exam_id, -1)::VARCHAR, nullif(preclinical_exam_id, -1)::VARCHAR,
        nullif(graduation_year, -1)::VARCHAR, nullif(profession, ''),
        nullif(profession_country_id, '')
    ])::VARCHAR AS studies
    FROM {{version_log}}
),
kept AS (
    SELECT * FROM described
    QUALIFY studies IS DISTINCT FROM
        lag(studies) OVER (PARTITION BY region, user_id ORDER BY version)
)
SELECT
    v.region, v.user_id, v.version,
    if(v.version = 1, v.created_at, v.updated_at)::DATE AS start_date,
    coalesce(successor.updated_at::DATE - 1, {{run_date}}) AS end_date,
    v.exam_id, v.preclinical_exam_id, v.graduation_year, v.profession, v.profession_country_id
FROM kept v
ASOF LEFT JOIN kept successor
    ON v.region = successor.region AND v.user_id = successor.user_id
    AND v.version < successor.version
