WITH days AS (
    SELECT region, user_id, updated_at::DATE AS saved, count(*) AS n
    FROM {{version_log}}
    GROUP BY ALL
)
SELECT
    region, user_id,
    row_number() OVER (PARTITION BY region ORDER BY sum(n) DESC, user_id) AS place,
    sum(n)::BIGINT AS n_versions, count(saved) AS n_save_days,
    coalesce(max(n) FILTER (saved IS NOT NULL), 0) AS most_in_one_day,
    user_id IN (23560, 107297, 125100) AS already_excluded
FROM days
GROUP BY region, user_id
QUALIFY place <= 20
