-- The status of each row of `days` (region, user_id, version, date), which the caller defines.
WITH calendar AS (
    SELECT
        semester,
        unnest(generate_series(semester_start, semester_end, INTERVAL 1 DAY))::DATE AS day
    FROM {{semesters}}
),
facts AS (
    SELECT
        d.region, d.user_id, d.version, d.date, s.semester, v.profession, p.programme, p.n_years,
        10 + s.semester - m.exam_semester AS user_semester,
        p.n_years + year(d.date) + (month(d.date) >= p.turn_month)::INTEGER
            - v.graduation_year::HUGEINT AS study_year
    FROM days d
    JOIN {{version_log}} v USING (region, user_id, version)
    JOIN {{exam_milestones}} m USING (region, user_id, version)
    JOIN {{programmes}} p USING (region, user_id, version)
    LEFT JOIN calendar s ON s.day = d.date
)
SELECT *, CASE
    WHEN region = 'eu' THEN {{study_phase}}
    WHEN programme IS NULL THEN 'Unknown'
    WHEN study_year BETWEEN 1 AND n_years
        THEN study_year || coalesce(['st', 'nd', 'rd'][study_year::INTEGER], 'th') || ' year'
    WHEN study_year IS NOT NULL THEN if(study_year < 1, 'pre_cycle', 'physician')
    ELSE if(profession = 'physician', 'physician label', 'Unknown ' || programme) END AS status
FROM facts
