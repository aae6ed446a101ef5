WITH career AS (
    SELECT n AS stage_no, if(n = 7, 'specialist', 'doctor t' || n) AS name FROM range(1, 8) t(n)
)
SELECT
    'eu_' || user_id AS user_guid, user_id, source_region, version, stage_no,
    name AS occupation_name, label AS occupation_label,
    (origin_date + to_years(stage_no::INTEGER - 1))::DATE AS start_date,
    if(stage_no = 7, DATE '2030-01-01', (origin_date + to_years(stage_no::INTEGER))::DATE)
        AS end_date
FROM (SELECT *, unnest(range(1, 8)) AS stage_no FROM {{residency_origins}})
JOIN career USING (stage_no)
LEFT JOIN {{occupation_labels}} USING (name)
