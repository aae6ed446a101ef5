-- The inferred daily profiles with one origin per physician, and specialists until the end of 2030.
WITH career AS (
    SELECT s.* REPLACE (if(stage_no = 7, DATE '2031-01-01', end_date) AS end_date)
    FROM {{career_stages}} s
    JOIN {{residency_origins}} o USING (user_id, source_region, version)
    WHERE o.strict_choice
)
SELECT p.* REPLACE (
    coalesce(c.occupation_name, p.occupation_name) AS occupation_name,
    coalesce(c.occupation_label, p.occupation_label) AS occupation_label
)
FROM {{profile_daily}} p
LEFT JOIN career c ON c.user_guid = p.user_guid AND p.date >= c.start_date AND p.date < c.end_date
