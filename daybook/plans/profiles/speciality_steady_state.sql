-- Repeats the step until the error, which shrinks by 0.85 each time, is below rounding.
WITH RECURSIVE flows AS {{speciality_switches}},
listed AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY region) AS even_share
    FROM (SELECT DISTINCT region, unnest([from_speciality, to_speciality]) AS name FROM flows)
),
chances AS (
    SELECT a.region, a.name AS origin, b.name AS target, 0.15 * a.even_share + 0.85 * coalesce(
        coalesce(f.n_switches, 0) / sum(f.n_switches) OVER (PARTITION BY a.region, a.name),
        a.even_share) AS chance
    FROM listed a
    JOIN listed b ON b.region = a.region
    LEFT JOIN flows f
        ON f.region = a.region AND f.from_speciality = a.name AND f.to_speciality = b.name
),
shares AS (
    SELECT 0 AS step, region, name AS speciality, even_share AS share FROM listed
    UNION ALL
    SELECT s.step + 1, s.region, c.target, sum(s.share * c.chance)
    FROM shares s JOIN chances c ON c.region = s.region AND c.origin = s.speciality
    WHERE s.step < 220
    GROUP BY ALL
)
SELECT region, speciality, share FROM shares WHERE step = 220
