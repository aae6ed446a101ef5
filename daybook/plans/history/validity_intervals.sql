SELECT *, if(start_date <= end_date, end_date - start_date + 1, 0) AS n_days
FROM (
    SELECT
        v.region, v.user_id, v.version,
        if(v.version = 1, v.created_at, v.updated_at)::DATE AS start_date,
        coalesce(successor.updated_at::DATE - 1, {{run_date}}) AS end_date
    FROM {{version_log}} v
    ASOF LEFT JOIN {{version_log}} successor
        ON v.region = successor.region AND v.user_id = successor.user_id
        AND v.version < successor.version
)
