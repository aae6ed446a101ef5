WITH held AS {{resolved_status_days}}
SELECT
    today.region, date_trunc('month', today.date)::DATE AS month, yesterday.status AS from_status,
    today.status AS to_status, count(*) AS n_moves, count(DISTINCT today.user_id) AS n_users,
    count(*) FILTER (today.version <> yesterday.version) AS n_by_edit,
    count(*) FILTER (today.version = yesterday.version) AS n_by_time
FROM held today
JOIN held yesterday
    ON yesterday.region = today.region AND yesterday.user_id = today.user_id
    AND yesterday.date = today.date - 1
WHERE today.status <> yesterday.status
GROUP BY ALL
