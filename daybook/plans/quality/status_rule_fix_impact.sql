WITH renumbered AS (
    SELECT
        d.user_id, d.profession, d.status AS old_status, d.implied_name AS old_name,
        10 + d.semester - s.semester AS user_semester
    FROM {{status_days}} d
    JOIN {{exam_milestones}} m USING (region, user_id, version)
    LEFT JOIN {{semesters}} s ON m.exam_date BETWEEN s.semester_start AND s.semester_end
    WHERE d.region = 'eu'
),
corrected AS (
    SELECT *, {{study_phase}} AS new_status, CASE WHEN new_status = 'A' THEN
        if(user_semester >= 28, 'specialist', 'doctor t' || greatest(user_semester // 2 - 7, 1))
        END AS new_name
    FROM renumbered
)
SELECT
    old_status, new_status, o.label AS old_occupation, n.label AS new_occupation,
    count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM corrected
LEFT JOIN {{occupation_labels}} o ON o.name = old_name
LEFT JOIN {{occupation_labels}} n ON n.name = new_name
WHERE old_status <> new_status OR o.label IS DISTINCT FROM n.label
GROUP BY ALL
