SELECT
    n.region, n.user_id, n.version, if(o.version IS NULL, 'inserted', 'updated') AS action,
    o.start_date AS old_start_date, o.end_date AS old_end_date, n.start_date, n.end_date
FROM {{validity_intervals after feed}} n
LEFT JOIN {{validity_intervals}} o USING (region, user_id, version)
WHERE o.start_date IS DISTINCT FROM n.start_date OR o.end_date IS DISTINCT FROM n.end_date
