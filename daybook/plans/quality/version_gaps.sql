WITH numbers AS (
    SELECT DISTINCT region, user_id, version FROM profile_versions WHERE version >= 1
),
gaps AS (
    SELECT
        region, user_id,
        lag(version, 1, 0) OVER (PARTITION BY region, user_id ORDER BY version) + 1 AS missing_from,
        version - 1 AS missing_to
    FROM numbers
    QUALIFY missing_from <= missing_to
)
SELECT g.*, missing_to - missing_from + 1 AS n_missing, count(DISTINCT f.version) AS n_in_feed
FROM gaps g
LEFT JOIN profile_feed f
    ON f.region = g.region AND f.user_id = g.user_id
    AND f.version BETWEEN g.missing_from AND g.missing_to
GROUP BY ALL
