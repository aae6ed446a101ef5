WITH RECURSIVE stays AS (
    SELECT user_id, start_date, list_position(
        ['VK', 'M1', 'K', 'M2', 'PJ-M3-A05', 'A'], replace(status, 'A-label', 'A'))::BIGINT AS step
    FROM {{status_spells}}
    WHERE region = 'eu'
),
reached AS (
    SELECT
        user_id, arg_min(step, start_date) AS entry_step, min(start_date) AS entered,
        arg_min(step, start_date) AS step, min(start_date) AS reached_on
    FROM stays
    WHERE step IS NOT NULL
    GROUP BY user_id
    UNION ALL
    SELECT r.user_id, r.entry_step, r.entered, s.step, min(s.start_date)
    FROM reached r
    JOIN stays s ON s.user_id = r.user_id AND s.step = r.step + 1 AND s.start_date > r.reached_on
    GROUP BY ALL
),
grid AS (
    SELECT entry_step, count(DISTINCT user_id) AS n_entered, unnest(range(entry_step, 7)) AS step
    FROM reached
    GROUP BY entry_step
)
SELECT
    entry_step, step, count(user_id) AS n_users, count(user_id) / n_entered AS share,
    avg(reached_on - entered) AS mean_days
FROM grid LEFT JOIN reached USING (entry_step, step)
GROUP BY entry_step, step, n_entered
