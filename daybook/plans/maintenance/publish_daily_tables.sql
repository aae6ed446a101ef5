WITH stored AS (
    SELECT 'profile_daily' AS table_name, region, user_id, date FROM {{profile_daily}}
    UNION ALL SELECT 'profile_daily_inferred', region, user_id, date FROM {{profile_daily_inferred}}
    UNION ALL SELECT 'status_daily', region, user_id, date FROM {{study_days}}
    UNION ALL SELECT 'status_daily_inferred', region, user_id, date FROM {{study_days}}
)
SELECT
    table_name, region, year(date) AS year, count(*) AS n_rows,
    count(DISTINCT (user_id, date)) AS n_user_days, count(DISTINCT user_id) AS n_users,
    min(date) AS first_date, max(date) AS last_date
FROM stored
GROUP BY ALL
