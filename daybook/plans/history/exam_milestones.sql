WITH dated AS (
    SELECT
        v.region, v.user_id, v.version,
        coalesce(v.preclinical_exam_id, v.exam_id) AS chosen_exam_id,
        (e.own_date + to_years(if(v.preclinical_exam_id IS NULL, 0, 3)))::DATE AS exam_date
    FROM {{version_log}} v
    LEFT JOIN {{exam_dates}} e
        ON e.region = v.region AND e.exam_id = coalesce(v.preclinical_exam_id, v.exam_id)
)
SELECT dated.*, semester AS exam_semester
FROM dated
LEFT JOIN {{semesters}} ON exam_date BETWEEN semester_start AND semester_end - 1
