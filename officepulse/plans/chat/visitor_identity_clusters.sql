WITH RECURSIVE details AS (
    SELECT DISTINCT visitor_id,
        lower(regexp_replace(answer, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS detail
    FROM (SELECT visitor_id, unnest(answers, recursive := true) FROM chat_records)
    WHERE visitor_id IS NOT NULL AND (
        (question LIKE '%Contact email' AND detail LIKE '%@%')
        OR (question LIKE '%Case reference' AND detail LIKE 'cs-%')
    )
), reached (visitor_id, other) AS (
    SELECT visitor_id, visitor_id FROM chat_records WHERE visitor_id IS NOT NULL
    UNION
    SELECT reached.visitor_id, far.visitor_id
    FROM reached
    JOIN details AS near ON near.visitor_id = reached.other
    JOIN details AS far USING (detail)
)
SELECT visitor_id, min(other) AS cluster_id, count(*) AS cluster_visitors
FROM reached
GROUP BY ALL
