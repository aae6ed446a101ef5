SELECT
    region, status, count(length) AS n_finished, count(*) - count(length) AS n_open,
    avg(length) AS mean_days,
    list(length ORDER BY length NULLS LAST)[(count(length) + 1) // 2] AS median_days,
    list(length ORDER BY length NULLS LAST)[(9 * count(length) + 9) // 10] AS p90_days,
    max(length) AS max_days
FROM (SELECT region, status, if(next_status IS NULL, NULL, n_days) AS length FROM {{status_spells}})
GROUP BY region, status
