-- The rows of every normalised text, of which approx_frequent_occupation_texts finds the commonest.
SELECT
    trim(regexp_replace(
        translate(occupation_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[ \t\r\n]+', ' ', 'g'
    ), ' ') AS normalised_text,
    count(*) AS n_rows
FROM profile_versions
WHERE normalised_text <> ''
GROUP BY ALL
