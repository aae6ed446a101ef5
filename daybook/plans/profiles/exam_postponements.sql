SELECT
    region, user_id, version, lag(exam_date) OVER in_order AS from_date, exam_date AS to_date,
    exam_semester - lag(exam_semester) OVER in_order AS shift_semesters,
    exam_semester - first_value(exam_semester) OVER in_order AS total_shift,
    from_date - updated_at::DATE AS notice_days
FROM {{exam_milestones}} JOIN {{version_log}} USING (region, user_id, version)
WHERE exam_semester IS NOT NULL
WINDOW in_order AS (PARTITION BY region, user_id ORDER BY version)
QUALIFY shift_semesters <> 0
