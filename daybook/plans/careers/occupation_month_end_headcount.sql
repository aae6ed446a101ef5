WITH readings AS (
    SELECT
        region, date AS month_end, unnest([true, false]) AS is_stated,
        unnest([stated, coalesce(projected, stated)]) AS occupation_name
    FROM {{occupation_days}}
    WHERE date = last_day(date) AND date <= {{run_date}}
)
SELECT
    region, month_end, occupation_name, count(*) FILTER (is_stated) AS n_stated,
    count(*) FILTER (NOT is_stated) AS n_corrected
FROM readings
GROUP BY ALL
