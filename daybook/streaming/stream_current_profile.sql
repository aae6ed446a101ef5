SELECT * EXCLUDE (created_at, action)
FROM {{feed_upsert}}
QUALIFY version = max(version) OVER (PARTITION BY region, user_id)
