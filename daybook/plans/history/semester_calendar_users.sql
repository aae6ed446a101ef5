WITH met AS (
    SELECT DISTINCT semester, region, user_id, version
    FROM {{study_days}} JOIN {{semesters}} ON date BETWEEN semester_start AND semester_end
),
marked AS (
    SELECT
        semester, region || '_' || user_id AS person,
        semester = min(semester) OVER (PARTITION BY region, user_id) AS is_new
    FROM met
),
calendar AS (SELECT * FROM {{semesters}} UNION ALL SELECT 62, DATE '2030-10-20', NULL)
SELECT
    semester, semester_start, semester_end, count(person) AS n_intervals,
    count(DISTINCT person) AS n_users, count(DISTINCT person) FILTER (is_new) AS n_new_users
FROM calendar LEFT JOIN marked USING (semester)
GROUP BY ALL
