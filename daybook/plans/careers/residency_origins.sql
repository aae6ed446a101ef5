WITH residents AS (
    SELECT *, coalesce(region = 'eu' AND profession = 'physician', false) AS is_report
    FROM {{labelled_versions}}
    WHERE regexp_full_match(occupation_name, 'doctor t[1-6]')
),
latest AS (
    SELECT * FROM residents
    QUALIFY updated_at = max(if(is_report, updated_at, NULL)) OVER (PARTITION BY user_id)
)
SELECT
    user_id, region AS source_region, version, occupation_name, updated_at AS reported_at,
    (updated_at::DATE - to_years(right(occupation_name, 1)::INTEGER - 1))::DATE AS origin_date,
    is_report AND version = max(if(is_report, version, NULL)) OVER (PARTITION BY user_id)
        AS strict_choice
FROM latest
