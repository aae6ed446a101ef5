WITH winners AS (
    SELECT
        region, user_id, version, created_at, updated_at, profession, exam_id, preclinical_exam_id,
        graduation_year, profession_country_id, aspired_speciality_id, occupation_id,
        study_objective_id, stage, occupation_text, delivery_id
    FROM profile_feed
    WHERE region IS NOT NULL AND user_id IS NOT NULL AND version IS NOT NULL
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY region, user_id, version)
),
logged AS {{version_log}},
news AS (SELECT * EXCLUDE (delivery_id) FROM winners EXCEPT SELECT * FROM logged)
SELECT w.*, CASE
    WHEN l.version IS NULL THEN 'inserted' WHEN n.version IS NULL THEN 'unchanged' ELSE 'updated'
    END AS action
FROM winners w
LEFT JOIN logged l USING (region, user_id, version)
LEFT JOIN news n USING (region, user_id, version)
UNION ALL
SELECT *, NULL, 'unchanged' FROM logged ANTI JOIN winners USING (region, user_id, version)
