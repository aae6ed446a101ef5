WITH renumbered AS (
    SELECT
        d.region, d.user_id, d.date, d.profession, d.status AS old_status,
        10 + d.semester - s.semester AS user_semester
    FROM {{status_days}} d
    JOIN {{exam_milestones}} m USING (region, user_id, version)
    LEFT JOIN {{semesters}} s ON m.exam_date BETWEEN s.semester_start AND s.semester_end
),
corrected AS (
    SELECT *, if(region = 'eu', {{study_phase}}, old_status) AS status FROM renumbered
)
SELECT
    region || '_' || user_id AS user_guid, region, user_id, date, status,
    label AS occupation_detection, user_semester,
    min(if(status = 'A', year(date), NULL)) OVER (PARTITION BY region, user_id) AS graduation_de
FROM corrected
LEFT JOIN {{occupation_labels}} ON name = CASE WHEN status = 'A' THEN
    if(user_semester >= 28, 'specialist', 'doctor t' || greatest(user_semester // 2 - 7, 1)) END
