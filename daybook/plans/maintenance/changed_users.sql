-- The users whose rows differ between `old_rows` and `new_rows`, which the caller defines.
WITH counted AS (
    SELECT
        * EXCLUDE (is_old),
        count(*) FILTER (is_old) AS n_old, count(*) FILTER (NOT is_old) AS n_new
    FROM (SELECT *, true AS is_old FROM old_rows UNION ALL SELECT *, false FROM new_rows)
    GROUP BY ALL
)
SELECT
    region, user_id, sum(n_old)::BIGINT AS rows_before, sum(n_new)::BIGINT AS rows_after,
    sum(greatest(n_old - n_new, 0))::BIGINT AS rows_removed,
    sum(greatest(n_new - n_old, 0))::BIGINT AS rows_added,
    min(date) FILTER (n_old <> n_new) AS first_changed_date,
    max(date) FILTER (n_old <> n_new) AS last_changed_date
FROM counted
GROUP BY region, user_id
HAVING bool_or(n_old <> n_new)
