WITH users AS (
    SELECT region, user_id, min(created_at)::DATE AS signed_up, max(version) AS highest
    FROM profile_versions
    GROUP BY ALL
)
SELECT
    region, date_trunc('month', signed_up)::DATE AS signup_month, attribute,
    count(DISTINCT user_id) AS n_users,
    count(DISTINCT user_id) FILTER (is_filled) AS n_ever,
    count(DISTINCT user_id) FILTER (is_filled AND updated_at::DATE <= signed_up + 6)
        AS n_first_week,
    count(DISTINCT user_id) FILTER (is_filled AND version = highest) AS n_now
FROM {{attribute_values}} JOIN users USING (region, user_id)
GROUP BY ALL
