WITH counted AS (
    SELECT
        region, user_id, version, created_at, updated_at, profession_country_id,
        count(*) AS n_copies
    FROM profile_versions
    GROUP BY ALL
),
checked AS (
    SELECT
        region, user_id, version, n_copies,
        n_copies > 1 AS repeated,
        created_at IS NULL AS no_created_at,
        updated_at IS NULL AS no_updated_at,
        updated_at < created_at AS before_creation,
        updated_at < lag(updated_at) OVER (PARTITION BY region, user_id ORDER BY version)
            AS backdated,
        updated_at::DATE > {{run_date}} AS future,
        region NOT IN ('eu', 'us') AS unknown_region,
        NOT regexp_full_match(profession_country_id, '[A-Z][A-Z]') AS bad_country
    FROM counted
)
SELECT region, user_id, version, rule, n_copies
FROM (
    UNPIVOT checked ON COLUMNS(* EXCLUDE (region, user_id, version, n_copies))
    INTO NAME rule VALUE is_broken
)
WHERE is_broken
