SELECT
    d.region, year(d.date) AS year,
    CASE
        WHEN status = 'Unknown' THEN if(d.region = 'us', 'no_country', 'other_region')
        WHEN status IN ('Unknown US', 'Unknown CB', 'Unknown INT') THEN 'no_graduation_year'
        WHEN m.chosen_exam_id IS NULL THEN 'no_exam'
        WHEN e.exam_id IS NULL THEN 'exam_not_found'
        WHEN m.exam_date IS NULL THEN 'no_exam_date'
        ELSE 'no_exam_semester'
    END AS cause,
    count(*) AS n_rows, count(DISTINCT d.user_id) AS n_users
FROM {{status_days}} d
JOIN {{exam_milestones}} m USING (region, user_id, version)
LEFT JOIN {{exam_dates}} e ON e.region = d.region AND e.exam_id = m.chosen_exam_id
WHERE status LIKE 'Unknown%'
GROUP BY ALL
