SELECT
    region, updated_at::DATE AS save_date, count(*) AS n_deliveries,
    count(DISTINCT (user_id, version)) AS n_versions, count(DISTINCT user_id) AS n_users,
    count(*) FILTER (received_at::DATE > updated_at::DATE) AS n_late,
    max(received_at) AS last_received_at
FROM profile_feed
WHERE region IS NOT NULL AND user_id IS NOT NULL AND version IS NOT NULL AND updated_at IS NOT NULL
GROUP BY ALL
