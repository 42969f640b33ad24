WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), terms AS (
    SELECT kind, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE kind = 'document' GROUP BY ALL
), measured AS (
    SELECT *,
           count(DISTINCT doc_id) OVER () AS all_documents,
           sum(tf) OVER () AS all_terms,
           sum(tf) OVER (PARTITION BY doc_id) AS own_terms,
           count(*) OVER (PARTITION BY term) AS df
    FROM postings
), scored AS (
    SELECT id AS item_id, doc_id, sum(
        floor(1000 * ln((2 * all_documents + 2) / (2 * df + 1)))::BIGINT * (
            (1000000000 * tf)
            // (1000 * tf + 12 * (75 + (25 * own_terms * all_documents) // all_terms))
        )
    )::BIGINT AS score
    FROM terms JOIN measured USING (term)
    WHERE kind = 'item'
    GROUP BY ALL
)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id,
       score
FROM scored
WHERE score > 0
QUALIFY rank <= 20
