WITH both_tables AS (
    SELECT *, true AS is_old FROM {{status_daily}}
    UNION ALL SELECT *, false FROM {{status_daily after feed}}
),
compared AS (
    SELECT
        region, user_id,
        if(date <= {{run_date}} AND sum(if(is_old, -1, 1)) <> 0, date, NULL) AS restated,
        max(graduation_de) FILTER (is_old) AS old_year,
        max(graduation_de) FILTER (NOT is_old) AS new_year
    FROM both_tables
    GROUP BY region, user_id, date, status, user_semester
)
SELECT
    region, user_id, count(DISTINCT restated) AS n_restated_days,
    min(restated) AS first_restated_date, max(old_year) AS old_graduation_de,
    max(new_year) AS new_graduation_de
FROM compared
GROUP BY region, user_id
HAVING n_restated_days > 0 OR old_graduation_de IS DISTINCT FROM new_graduation_de
