SELECT
    e.region, e.exam_id, own_date,
    CASE
        WHEN year IS NULL OR month IS NULL THEN 'incomplete'
        WHEN own_date IS NULL THEN 'invalid'
        WHEN own_date NOT BETWEEN DATE '2000-04-20' AND DATE '2030-10-19' THEN 'outside_calendar'
        WHEN strftime(own_date, '%m-%d') IN ('04-19', '10-19') THEN 'last_day'
        ELSE 'ok'
    END AS verdict,
    count(m.version) AS n_versions, count(DISTINCT m.user_id) AS n_users
FROM {{exam_dates}} e
LEFT JOIN {{exam_milestones}} m ON m.region = e.region AND m.chosen_exam_id = e.exam_id
GROUP BY ALL
