WITH stated AS (
    SELECT
        region, user_id, version, nullif(exam_id, -1) AS exam, nullif(graduation_year, -1) AS year,
        nullif(profession, '') AS job, nullif(profession_country_id, '') AS country
    FROM {{version_log}}
)
SELECT
    region, user_id, version,
    last_value(exam IGNORE NULLS) OVER so_far AS exam_id,
    last_value(year IGNORE NULLS) OVER so_far AS graduation_year,
    last_value(job IGNORE NULLS) OVER so_far AS profession,
    last_value(country IGNORE NULLS) OVER so_far AS profession_country_id,
    (exam IS DISTINCT FROM exam_id)::BIGINT + (year IS DISTINCT FROM graduation_year)::BIGINT
        + (job IS DISTINCT FROM profession)::BIGINT
        + (country IS DISTINCT FROM profession_country_id)::BIGINT AS n_filled
FROM stated
WINDOW so_far AS (PARTITION BY region, user_id ORDER BY version)
