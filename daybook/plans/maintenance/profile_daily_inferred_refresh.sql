WITH old_rows AS {{profile_daily_inferred}},
new_rows AS {{profile_daily_inferred after feed}},
old_sets AS (
    SELECT
        region, user_id, date,
        list_sort(list(DISTINCT to_json([occupation_name, occupation_label])::VARCHAR)) AS pairs
    FROM old_rows GROUP BY region, user_id, date
),
new_sets AS (
    SELECT
        region, user_id, date,
        list_sort(list(DISTINCT to_json([occupation_name, occupation_label])::VARCHAR)) AS pairs
    FROM new_rows GROUP BY region, user_id, date
),
restated AS (
    SELECT region, user_id, count(*) FILTER (old_sets.pairs <> new_sets.pairs) AS n
    FROM old_sets JOIN new_sets USING (region, user_id, date)
    GROUP BY ALL
),
old_origins AS (
    SELECT 'eu' AS region, user_id, min(origin_date) AS old_origin_date
    FROM {{residency_origins}} GROUP BY user_id
),
new_origins AS (
    SELECT 'eu' AS region, user_id, min(origin_date) AS new_origin_date
    FROM {{residency_origins after feed}} GROUP BY user_id
)
SELECT changed.*, coalesce(n, 0) AS n_occupation_restated, old_origin_date, new_origin_date
FROM {{changed_users}} changed
LEFT JOIN restated USING (region, user_id)
LEFT JOIN old_origins USING (region, user_id)
LEFT JOIN new_origins USING (region, user_id)
