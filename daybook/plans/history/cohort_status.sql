WITH days AS (
    SELECT region, user_id, version, updated_at::DATE AS date
    FROM {{version_log}}
    WHERE region <> 'eu' AND updated_at IS NOT NULL
)
SELECT region, user_id, version, date, programme, status FROM {{statuses_of_days}}
