WITH days AS (
    SELECT region, user_id, max(version) AS version, {{run_date}} AS date
    FROM profile_versions
    GROUP BY region, user_id
)
SELECT region, status, count(*) AS n_users FROM {{statuses_of_days}} GROUP BY ALL
