SELECT
    date AS month_end,
    CASE grouping(region, speciality_group, speciality)
        WHEN 0 THEN 'speciality' WHEN 1 THEN 'group' WHEN 3 THEN 'region' ELSE 'all' END AS level,
    region, speciality_group, speciality, count(*) AS n_users,
    count(*) FILTER (profession = 'physician') AS n_physicians
FROM {{resolved_days}} JOIN {{labelled_versions}} USING (region, user_id, version)
WHERE date = last_day(date) AND date <= {{run_date}}
GROUP BY date, ROLLUP (region, speciality_group, speciality)
