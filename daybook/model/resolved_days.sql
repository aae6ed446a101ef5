-- The highest valid version of each user on each day.
SELECT region, user_id, date, max(version) AS version FROM {{version_days}} GROUP BY ALL
