-- The edit distance counts bytes, so each pair's other characters are first given unused ones.
WITH unknown AS (
    (SELECT lca FROM call_origins UNION SELECT lca FROM chat_daily) EXCEPT SELECT lca FROM offices
), pairs AS (
    SELECT unknown.lca, office_id, office.lca AS suggested_lca,
        lower(regexp_replace(unknown.lca, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS a,
        lower(regexp_replace(office.lca, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS b,
        regexp_replace(a || b, '[[:ascii:]]', '', 'g') AS wide,
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS unused,
        levenshtein(translate(a, wide, unused), translate(b, wide, unused))::INTEGER AS distance
    FROM unknown, offices AS office
)
SELECT lca, office_id, suggested_lca, distance
FROM unknown
LEFT JOIN (SELECT * FROM pairs WHERE distance <= 2) USING (lca)
WHERE lca IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lca ORDER BY distance, office_id) = 1
