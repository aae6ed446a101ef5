WITH ordered AS (
    SELECT
        user_id, ts, event_type, row_number() OVER in_order AS place,
        event_type IS DISTINCT FROM lag(event_type) OVER in_order AS differs
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY ts, event_id, event_type NULLS FIRST)
),
states AS (
    SELECT *, coalesce(
        lead(ts::DATE) OVER (PARTITION BY user_id ORDER BY place), DATE '2024-02-01'
    ) - ts::DATE AS n_days
    FROM ordered
    WHERE place = 1 OR differs
)
SELECT user_id, ts::DATE + unnest(range(n_days))::INTEGER AS date, event_type, ts AS since_ts
FROM states
