WITH versions AS {{version_log}},
dangling AS (
    SELECT 'user_id' AS column_name, region, user_id AS missing_id, user_id FROM versions v
    ANTI JOIN user_accounts t ON t.region = v.region AND t.id = v.user_id
    UNION ALL
    SELECT 'aspired_speciality_id', region, aspired_speciality_id, user_id FROM versions v
    ANTI JOIN specialities t ON t.region = v.region AND t.id = v.aspired_speciality_id
    UNION ALL
    SELECT 'occupation_id', region, occupation_id, user_id FROM versions v
    ANTI JOIN occupations t ON t.region = v.region AND t.id = v.occupation_id
    UNION ALL
    SELECT 'study_objective_id', region, study_objective_id, user_id FROM versions v
    ANTI JOIN study_objectives t ON t.region = v.region AND t.id = v.study_objective_id
    UNION ALL
    SELECT 'exam_id', region, exam_id, user_id FROM versions v
    ANTI JOIN exams t ON t.region = v.region AND t.id = v.exam_id
    UNION ALL
    SELECT 'preclinical_exam_id', region, preclinical_exam_id, user_id FROM versions v
    ANTI JOIN exams t ON t.region = v.region AND t.id = v.preclinical_exam_id
)
SELECT column_name, region, missing_id, count(*) AS n_versions, count(DISTINCT user_id) AS n_users
FROM dangling
WHERE missing_id IS NOT NULL
GROUP BY ALL
