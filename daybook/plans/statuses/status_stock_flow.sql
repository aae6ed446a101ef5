WITH spells AS {{status_spells}},
months AS (
    SELECT region, status, unnest(generate_series(
        date_trunc('month', min(start_date)), {{run_date}}, INTERVAL 1 MONTH))::DATE AS month
    FROM spells
    GROUP BY region, status
)
SELECT
    region, status, month,
    count(*) FILTER (month - 1 BETWEEN start_date AND end_date) AS n_opening,
    count(*) FILTER (start_date BETWEEN month AND last_day(month)) AS n_entered,
    count(*) FILTER (end_date + 1 BETWEEN month AND last_day(month)) AS n_left,
    count(*) FILTER (last_day(month) BETWEEN start_date AND end_date) AS n_closing
FROM months JOIN spells USING (region, status)
GROUP BY ALL
