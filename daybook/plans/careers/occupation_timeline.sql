WITH named AS (
    SELECT
        region, user_id, date, coalesce(projected, stated) AS occupation_name,
        if(projected IS NULL, 'stated', 'inferred') AS source
    FROM {{occupation_days}}
),
runs AS (
    SELECT *, date - (row_number() OVER alike)::INTEGER AS run
    FROM named
    WINDOW alike AS (PARTITION BY region, user_id, occupation_name, source ORDER BY date)
)
SELECT region, user_id, min(date) AS start_date, max(date) AS end_date, occupation_name, source
FROM runs
GROUP BY region, user_id, occupation_name, source, run
