WITH steps AS (
    SELECT
        v.region, v.user_id, s.name AS to_speciality,
        lag(s.name) OVER (PARTITION BY v.region, v.user_id ORDER BY v.version) AS from_speciality
    FROM {{version_log}} v
    JOIN specialities s ON s.region = v.region AND s.id = v.aspired_speciality_id
    WHERE s.name IS NOT NULL
),
flows AS (
    SELECT
        region, from_speciality, to_speciality, count(*) AS n_switches,
        count(DISTINCT user_id) AS n_users
    FROM steps
    WHERE from_speciality <> to_speciality
    GROUP BY ALL
)
SELECT f.*, f.n_switches - coalesce(back.n_switches, 0) AS net_switches
FROM flows f
LEFT JOIN flows back
    ON back.region = f.region
    AND back.from_speciality = f.to_speciality AND back.to_speciality = f.from_speciality
