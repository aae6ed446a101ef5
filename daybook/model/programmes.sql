-- Each version's programme, its length and the month in which its years begin.
WITH coded AS (
    SELECT region, user_id, version, CASE
        WHEN region <> 'us' OR profession_country_id IS NULL THEN NULL
        WHEN profession_country_id = 'US' THEN 'US'
        -- Countries whose schools run the Caribbean programme.
        WHEN profession_country_id IN (
            'AG', 'AI', 'AW', 'BB', 'BQ', 'BZ', 'CW', 'DM', 'GD',
            'JM', 'KN', 'KY', 'LC', 'MS', 'PR', 'SX', 'TT', 'VC') THEN 'CB'
        ELSE 'INT' END AS programme
    FROM {{version_log}}
)
SELECT *
FROM coded
LEFT JOIN (VALUES ('US', 4, 6), ('CB', 5, 6), ('INT', 6, 7)) p(programme, n_years, turn_month)
    USING (programme)
