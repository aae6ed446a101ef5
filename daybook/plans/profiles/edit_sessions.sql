WITH saves AS (
    SELECT
        region, user_id, version, updated_at,
        to_json((
            profession, exam_id, preclinical_exam_id, graduation_year, profession_country_id,
            aspired_speciality_id, occupation_id, study_objective_id, stage, occupation_text
        ))::VARCHAR AS profile,
        if(updated_at <= lag(updated_at) OVER in_order + INTERVAL 30 MINUTE, 0, 1) AS opens
    FROM {{version_log}}
    WHERE updated_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY region, user_id ORDER BY updated_at, version)
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY region, user_id ORDER BY updated_at, version) AS number
    FROM saves
),
sessions AS (
    SELECT
        region, user_id, number::BIGINT AS session_no, min(updated_at) AS started_at,
        max(updated_at) AS ended_at, count(*) AS n_versions,
        last(version ORDER BY updated_at, version) AS last_version,
        last(profile ORDER BY updated_at, version) AS profile
    FROM numbered
    GROUP BY ALL
)
SELECT
    * EXCLUDE (profile),
    profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY region, user_id ORDER BY session_no)
        AS changed
FROM sessions
