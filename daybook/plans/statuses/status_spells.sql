WITH runs AS (
    SELECT *, date - (row_number() OVER alike)::INTEGER AS run
    FROM {{resolved_status_days}}
    WINDOW alike AS (PARTITION BY region, user_id, status ORDER BY date)
),
stays AS (
    SELECT
        region, user_id, status, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days
    FROM runs
    GROUP BY region, user_id, status, run
)
SELECT
    region, user_id, row_number() OVER in_order AS spell_no, status, start_date, end_date, n_days,
    lag(status) OVER in_order AS previous_status, lead(status) OVER in_order AS next_status
FROM stays
WINDOW in_order AS (PARTITION BY region, user_id ORDER BY start_date)
