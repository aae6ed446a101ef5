WITH users AS (
    SELECT
        year(min(date)) AS first_year, max(graduation_de) AS graduation_de,
        min(date) FILTER (status = 'A') = min(date) AS on_arrival
    FROM {{status_daily}}
    WHERE region = 'eu'
    GROUP BY user_id
),
cohorts AS (
    SELECT
        first_year, graduation_de, count(*) AS n_users,
        count(*) FILTER (on_arrival) AS n_graduated_on_arrival
    FROM users
    GROUP BY ALL
)
SELECT
    c.*, sum(peer.n_users) FILTER (peer.graduation_de <= c.graduation_de) / sum(peer.n_users)
        AS cumulative_share
FROM cohorts c JOIN cohorts peer USING (first_year)
GROUP BY ALL
