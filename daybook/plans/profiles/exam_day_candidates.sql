WITH past AS (SELECT region, exam_id, own_date FROM {{exam_dates}} WHERE own_date <= {{run_date}}),
named AS (
    SELECT DISTINCT region, user_id, version, unnest([exam_id, preclinical_exam_id]) AS exam_id
    FROM profile_versions
),
candidates AS (
    SELECT
        region, exam_id, user_id, bool_or(date = own_date - 90) AS before_it,
        bool_or(date = own_date) AS on_day
    FROM named
    JOIN past USING (region, exam_id)
    LEFT JOIN {{resolved_days}} USING (region, user_id, version)
    GROUP BY ALL
)
SELECT
    region, exam_id, own_date, count(user_id) AS n_ever, count(*) FILTER (before_it) AS n_before,
    count(*) FILTER (on_day) AS n_on_day, count(*) FILTER (before_it AND on_day) AS n_both
FROM past LEFT JOIN candidates USING (region, exam_id)
GROUP BY ALL
