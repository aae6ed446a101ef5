SELECT
    stated, projected AS from_report, implied_name AS from_semester, count(*) AS n_days,
    count(DISTINCT user_id) AS n_users
FROM {{occupation_days}}
LEFT JOIN {{resolved_status_days}} USING (region, user_id, date)
WHERE region = 'eu'
GROUP BY ALL
