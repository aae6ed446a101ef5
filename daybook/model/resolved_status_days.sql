-- Each user's status on each day, by their highest valid version.
SELECT * FROM {{status_days}}
QUALIFY version = max(version) OVER (PARTITION BY region, user_id, date)
