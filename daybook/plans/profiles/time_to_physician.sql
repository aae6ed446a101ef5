WITH saves AS (
    SELECT DISTINCT region, user_id, profession, updated_at::DATE AS saved
    FROM profile_versions
    WHERE updated_at::DATE <= {{run_date}}
),
students AS (
    SELECT region, user_id, min(saved) AS entered
    FROM saves
    WHERE profession = 'student'
    GROUP BY ALL
),
followed AS (
    SELECT
        s.region, min(p.saved) IS NOT NULL AS converts,
        coalesce(min(p.saved), {{run_date}}) - s.entered AS duration
    FROM students s
    LEFT JOIN saves p
        ON p.region = s.region AND p.user_id = s.user_id
        AND p.profession = 'physician' AND p.saved > s.entered
    GROUP BY s.region, s.user_id, s.entered
),
moments AS (SELECT DISTINCT region, duration AS duration_days FROM followed WHERE converts),
counted AS (
    SELECT
        region, duration_days, count(*) FILTER (duration >= duration_days) AS n_at_risk,
        count(*) FILTER (converts AND duration = duration_days) AS n_converted
    FROM moments JOIN followed USING (region)
    GROUP BY ALL
)
SELECT
    *, product(1 - n_converted / n_at_risk) OVER (PARTITION BY region ORDER BY duration_days)
        AS still_student
FROM counted
