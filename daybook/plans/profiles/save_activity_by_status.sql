WITH saves AS (
    SELECT region, user_id, updated_at::DATE AS date, count(*) AS n
    FROM {{version_log}}
    GROUP BY ALL
)
SELECT
    region, status, count(*) AS n_days, count(n) AS n_active_days,
    coalesce(sum(n), 0)::BIGINT AS n_saves, count(n) / count(*) AS active_share
FROM {{resolved_status_days}}
LEFT JOIN saves USING (region, user_id, date)
GROUP BY ALL
