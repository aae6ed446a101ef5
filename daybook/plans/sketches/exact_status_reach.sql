-- The distinct users that approx_status_reach estimates.
SELECT region, status, grain, period_start, count(DISTINCT user_id) AS n_users
FROM (
    SELECT
        region, status, user_id, unnest(['month', 'year', 'all']) AS grain,
        unnest([month, date_trunc('year', month), NULL])::DATE AS period_start
    FROM (
        SELECT DISTINCT region, status, user_id, date_trunc('month', date) AS month
        FROM {{resolved_status_days}}
    )
)
GROUP BY ALL
