SELECT region, user_id, min(date) AS start_date, max(date) AS end_date, version
FROM (
    SELECT *, date - (row_number() OVER days)::INTEGER AS run
    FROM {{resolved_days}}
    WINDOW days AS (PARTITION BY region, user_id, version ORDER BY date)
)
GROUP BY region, user_id, version, run
