WITH days AS (
    SELECT
        user_guid, region, user_id, date,
        struct_pack(
            study_objective, stage, profession, speciality, speciality_group, occupation_name,
            occupation_label, occupation_text
        ) AS profile
    FROM {{resolved_days}}
    JOIN {{labelled_versions}} USING (region, user_id, version)
),
runs AS (
    SELECT *, date - (row_number() OVER alike)::INTEGER AS run
    FROM days
    WINDOW alike AS (PARTITION BY user_guid, profile ORDER BY date)
)
SELECT
    user_guid, region, user_id, min(date) AS start_date, max(date) AS end_date,
    bool_or(date = {{run_date}}) AS is_current, unnest(profile)
FROM runs
GROUP BY user_guid, region, user_id, profile, run
