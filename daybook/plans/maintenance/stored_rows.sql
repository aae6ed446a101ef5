-- Every row of the log and of the four daily tables, with all its values as `content`.
SELECT
    'profile_versions' AS table_name, region, user_id, year(updated_at) AS year,
    to_json(t)::VARCHAR AS content
FROM {{version_log}} t
UNION ALL SELECT 'profile_daily', region, user_id, year(date), to_json(t)::VARCHAR
FROM {{profile_daily}} t
UNION ALL SELECT 'profile_daily_inferred', region, user_id, year(date), to_json(t)::VARCHAR
FROM {{profile_daily_inferred}} t
UNION ALL SELECT 'status_daily', region, user_id, year(date), to_json(t)::VARCHAR
FROM {{status_daily}} t
UNION ALL SELECT 'status_daily_inferred', region, user_id, year(date), to_json(t)::VARCHAR
FROM {{status_daily_inferred}} t
