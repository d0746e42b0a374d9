WITH texts AS (
    SELECT row_number() OVER () AS text_row, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
),
text_lines AS MATERIALIZED (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS line_key
    FROM (
        SELECT text_row, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM texts
    )
),
common_keys AS (
    SELECT line_key, true AS is_common
    FROM (SELECT DISTINCT line_key, doc_id FROM text_lines WHERE line_key <> '')
    GROUP BY line_key
    HAVING count(*) >= 10
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(is_common) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (is_common IS NULL), ''))
        AS kept_sha256
FROM text_lines LEFT JOIN common_keys USING (line_key)
GROUP BY text_row, doc_id
