-- Each known user's stated and projected occupation on each day.
WITH career AS (
    SELECT s.*
    FROM {{career_stages}} s
    JOIN {{residency_origins}} o USING (user_id, source_region, version)
    WHERE o.strict_choice
)
SELECT d.region, d.user_id, d.date, v.occupation_name AS stated, c.occupation_name AS projected
FROM {{resolved_days}} d
JOIN {{labelled_versions}} v USING (region, user_id, version)
LEFT JOIN career c ON c.user_guid = v.user_guid AND d.date >= c.start_date AND d.date < c.end_date
