-- One row for each study interval and day of the semester calendar that it covers.
SELECT *
FROM (
    SELECT
        region, user_id, version,
        start_date + unnest(range(end_date - start_date + 1))::INTEGER AS date
    FROM {{study_intervals}}
)
WHERE date BETWEEN DATE '2000-04-20' AND DATE '2030-10-19'
