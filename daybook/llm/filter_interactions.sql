WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality, toxic, list_filter([
        if(len(words) < 50, 'A', NULL),
        if(100 * len(list_distinct(words)) < 65 * len(words), 'B', NULL),
        if(100 * len(regexp_extract_all(text, '[A-Z]')) > 5 * length(text), 'C', NULL),
        if(regexp_matches(text, '[#$%&*|]'), 'D', NULL),
        if(doc_id > min(doc_id) OVER (PARTITION BY text), 'E', NULL)
    ], lambda letter: letter IS NOT NULL) AS fails
    FROM texts LEFT JOIN labels USING (doc_id)
), orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
    WHERE NOT contains(filter_order, letter)
), outcomes AS (
    SELECT *, list_contains(fails, filter_order[step]) AS fails_here,
        coalesce(list_min([strpos(filter_order, letter) FOR letter IN fails]), 6) AS removed_at
    FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), orders, range(1, 6) steps(step)
    WHERE length(filter_order) = 5
), counted AS (
    SELECT part, filter_order, step::INTEGER AS step,
        sum(if(removed_at > step, n, 0))::BIGINT AS kept,
        sum(if(removed_at = step, n, 0))::BIGINT AS removed,
        sum(if(fails_here AND removed_at < step, n, 0))::BIGINT AS redundant,
        sum(if(fails_here AND len(fails) = 1, n, 0))::BIGINT AS unique_fails,
        sum(if(removed_at = step AND quality = 1, n, 0))::BIGINT AS good_lost,
        sum(if(removed_at = step AND toxic = 1, n, 0))::BIGINT AS toxic_lost
    FROM outcomes
    GROUP BY part, filter_order, step
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley
FROM counted
