WITH counts AS (
    SELECT region, status, date, count(*) AS n_users FROM {{resolved_status_days}} GROUP BY ALL
)
SELECT
    c.*, c.n_users / sum(c.n_users) OVER (PARTITION BY c.region, c.date) AS share,
    coalesce(ago.n_users, 0) AS n_users_year_ago
FROM counts c
LEFT JOIN counts ago ON ago.region = c.region AND ago.status = c.status AND ago.date = c.date - 364
