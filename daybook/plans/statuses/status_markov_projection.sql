WITH RECURSIVE observed AS (
    SELECT region, user_id, date, semester, status
    FROM {{resolved_status_days}}
    WHERE strftime(date, '%m-%d') IN ('04-20', '10-20') AND date <= DATE '2021-10-20'
),
pairs AS (
    SELECT a.region, a.status AS origin, b.status AS target, count(*) AS n
    FROM observed a
    JOIN observed b ON b.region = a.region AND b.user_id = a.user_id AND b.semester = a.semester + 1
    GROUP BY ALL
),
seen AS (
    SELECT region, status, count(*) FILTER (date = DATE '2021-10-20') AS n_users
    FROM observed
    GROUP BY ALL
),
chances AS (
    SELECT a.region, a.status AS origin, b.status AS target, coalesce(
        coalesce(p.n, 0) / sum(p.n) OVER (PARTITION BY a.region, a.status),
        (a.status = b.status)::INTEGER) AS chance
    FROM seen a
    JOIN seen b ON b.region = a.region
    LEFT JOIN pairs p ON p.region = a.region AND p.origin = a.status AND p.target = b.status
),
projected AS (
    SELECT region, 0::BIGINT AS step, status, n_users::DOUBLE AS expected_users FROM seen
    UNION ALL
    SELECT p.region, p.step + 1, c.target, sum(p.expected_users * c.chance)
    FROM projected p JOIN chances c ON c.region = p.region AND c.origin = p.status
    WHERE p.step < 10
    GROUP BY ALL
)
SELECT
    region, step, status, (DATE '2021-10-20' + to_months(6 * step::INTEGER))::DATE AS date,
    expected_users
FROM projected
