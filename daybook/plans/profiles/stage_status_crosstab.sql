SELECT
    region, status, stage, count(*) AS n_days, count(DISTINCT user_id) AS n_users,
    count(*) / sum(count(*)) OVER (PARTITION BY region, status) AS share
FROM {{resolved_days}}
JOIN {{version_log}} USING (region, user_id, version)
JOIN {{resolved_status_days}} USING (region, user_id, date)
GROUP BY region, status, stage
