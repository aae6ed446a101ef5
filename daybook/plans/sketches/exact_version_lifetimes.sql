-- All lifetimes of each group in order, whose percentiles approx_version_lifetimes estimates.
WITH lifetimes AS (
    SELECT
        region, profession,
        epoch_us(lead(updated_at) OVER (PARTITION BY region, user_id ORDER BY version))
            - epoch_us(updated_at) AS microseconds
    FROM {{version_log}}
)
SELECT region, profession, list(microseconds // 1000000 ORDER BY microseconds) AS seconds
FROM lifetimes
WHERE microseconds >= 0
GROUP BY region, profession
