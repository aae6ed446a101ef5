SELECT
    region, user_id, version, semester, min(date) AS segment_start, max(date) AS segment_end,
    user_semester
FROM {{status_days}}
GROUP BY ALL
