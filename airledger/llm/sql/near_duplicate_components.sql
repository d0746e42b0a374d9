WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[n : n + 3], ' ') FOR n IN range(1, greatest(len(words) - 2, 2))]
    ) AS shingle
    FROM texts
    WHERE len(words) > 0
),
set_sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM (SELECT DISTINCT doc_id FROM documents) LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
shared_counts AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
),
similar_pairs AS MATERIALIZED (
    SELECT one, other
    FROM shared_counts JOIN set_sizes a ON a.doc_id = one JOIN set_sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
),
reachable (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM set_sizes
    UNION
    SELECT doc_id, other FROM reachable JOIN similar_pairs ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM set_sizes JOIN reachable USING (doc_id)
GROUP BY ALL
