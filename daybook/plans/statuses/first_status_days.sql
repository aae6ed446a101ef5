SELECT
    region, user_id, status, min(date) AS first_date, max(date) AS last_date,
    count(DISTINCT date) AS n_days,
    min(date) - min(min(date)) OVER (PARTITION BY region, user_id) AS days_to_reach
FROM {{status_days}}
GROUP BY region, user_id, status
