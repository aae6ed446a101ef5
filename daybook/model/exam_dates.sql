-- Each exam with the date that its text fields spell, if any.
WITH spelled AS (SELECT *, year || '-' || month || '-' || coalesce(day, '15') AS text FROM exams)
SELECT
    region, id AS exam_id, year, month,
    CASE WHEN regexp_full_match(text, '[0-9]{4}(-[0-9][0-9]?){2}') AND year <> '0000'
        THEN try_cast(text AS DATE) END AS own_date
FROM spelled
