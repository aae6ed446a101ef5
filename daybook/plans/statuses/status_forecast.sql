WITH days AS (
    SELECT region, user_id, max(version) AS version, unnest(generate_series(
        DATE '2022-04-20', DATE '2030-04-20', INTERVAL 6 MONTH))::DATE AS date
    FROM profile_versions
    GROUP BY region, user_id
),
moves AS (
    SELECT *, status <> lag(status) OVER (PARTITION BY region, user_id ORDER BY date) AS arrives
    FROM {{statuses_of_days}}
)
SELECT region, date, status, count(*) AS n_users, sum(arrives::INTEGER)::BIGINT AS n_arrivals
FROM moves
GROUP BY ALL
