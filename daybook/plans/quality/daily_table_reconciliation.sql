WITH days AS (
    SELECT
        region, user_id, date,
        bool_or(is_profile) AS in_profile, bool_or(NOT is_profile) AS in_status
    FROM (
        SELECT region, user_id, date, true AS is_profile
        FROM {{version_days}} JOIN {{known_users}} USING (region, user_id)
        UNION ALL
        SELECT region, user_id, date, false FROM {{study_days}}
    )
    GROUP BY ALL
)
SELECT
    d.region, d.user_id,
    count(*) FILTER (in_profile AND in_status) AS n_both,
    count(*) FILTER (NOT in_status) AS n_profile_only,
    count(*) FILTER (NOT in_profile) AS n_status_only,
    min(date) FILTER (in_profile <> in_status) AS first_difference,
    CASE
        WHEN d.user_id IN (23560, 107297, 125100) THEN 'excluded'
        WHEN count(k.user_id) = 0 THEN 'no_account'
        WHEN bool_or(date BETWEEN DATE '2000-04-20' AND DATE '2030-10-19')
            FILTER (in_profile <> in_status) THEN 'timestamps'
        ELSE 'outside_calendar'
    END AS reason
FROM days d
LEFT JOIN {{known_users}} k USING (region, user_id)
GROUP BY d.region, d.user_id
HAVING bool_or(in_profile <> in_status)
