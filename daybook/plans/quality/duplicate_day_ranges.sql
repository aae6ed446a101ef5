WITH repeated AS (
    SELECT region, user_id, date, count(*) AS n_versions
    FROM {{version_days}}
    GROUP BY ALL
    HAVING count(*) > 1
),
runs AS (
    SELECT *, date - (row_number() OVER alike)::INTEGER AS run
    FROM repeated
    WINDOW alike AS (PARTITION BY region, user_id, n_versions ORDER BY date)
)
SELECT
    region, user_id, min(date) AS start_date, max(date) AS end_date, n_versions,
    sum(n_versions - 1)::BIGINT AS n_extra_rows
FROM runs
GROUP BY region, user_id, n_versions, run
