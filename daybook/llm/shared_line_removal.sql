WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 40 AND n_documents >= 5 AND doc_id < keeper AS is_dropped
    FROM keyed JOIN (
        SELECT key, count(DISTINCT doc_id) AS n_documents, max(doc_id) AS keeper
        FROM keyed GROUP BY key
    ) USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT is_dropped), ''))
        AS kept_sha256
FROM judged
GROUP BY doc_id
