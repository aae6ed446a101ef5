WITH stored AS (
    SELECT 'profile_versions' AS table_name, region, user_id FROM profile_versions
    UNION ALL SELECT 'profile_feed', region, user_id FROM profile_feed
    UNION ALL SELECT table_name, region, user_id
    FROM (WITH user_accounts AS (FROM earlier_user_accounts) FROM {{stored_rows}})
    WHERE table_name <> 'profile_versions'
)
SELECT
    table_name, s.region, count(*) AS rows_before, count(c.user_id) AS rows_erased,
    rows_before - rows_erased AS rows_after, count(DISTINCT c.user_id) AS users_erased
FROM stored s
LEFT JOIN {{closed_users}} c ON c.region = s.region AND c.user_id = s.user_id
GROUP BY table_name, s.region
