WITH counted AS (
    SELECT
        region, year(date) AS year, status, speciality, count(*) AS n_days,
        count(DISTINCT user_id) AS n_users
    FROM {{resolved_days}}
    JOIN {{labelled_versions}} USING (region, user_id, version)
    JOIN {{resolved_status_days}} USING (region, user_id, date)
    WHERE speciality IS NOT NULL
    GROUP BY ALL
)
SELECT
    region, year, status, speciality,
    rank() OVER (PARTITION BY region, year, status ORDER BY n_days DESC) AS place, n_days, n_users
FROM counted
QUALIFY place <= 5
