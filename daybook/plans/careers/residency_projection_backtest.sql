WITH reports AS (
    SELECT
        user_id, updated_at::DATE AS reported_on, right(occupation_name, 1)::BIGINT AS stage_no,
        lag(reported_on) OVER in_order AS earlier_day, lag(stage_no) OVER in_order AS earlier_no
    FROM {{labelled_versions}}
    WHERE region = 'eu' AND profession = 'physician' AND updated_at IS NOT NULL
        AND regexp_full_match(occupation_name, 'doctor t[1-6]')
    WINDOW in_order AS (PARTITION BY user_id ORDER BY version)
),
changes AS (
    SELECT *, len([n FOR n IN range(1, 100) IF earlier_day + to_years(n::INTEGER) <= reported_on])
        AS years_apart
    FROM reports
    WHERE stage_no <> earlier_no AND reported_on >= earlier_day
),
counted AS (
    SELECT
        years_apart, stage_no - least(earlier_no + years_apart, 7) AS years_off,
        count(*) AS n_reports, count(DISTINCT user_id) AS n_users
    FROM changes
    GROUP BY ALL
)
SELECT *, n_reports / sum(n_reports) OVER (PARTITION BY years_apart) AS share FROM counted
