WITH marked AS (
    SELECT visitor_id, engagement_id, skill, start_utc,
        start_utc > lag(start_utc) OVER (PARTITION BY visitor_id ORDER BY start_utc)
            + INTERVAL 30 MINUTE AS begins
    FROM chat_records
    WHERE visitor_id IS NOT NULL AND engagement_id IS NOT NULL AND start_utc IS NOT NULL
)
SELECT visitor_id, min(start_utc) AS session_start, max(start_utc) AS session_end,
    count(DISTINCT engagement_id) AS chats, count(DISTINCT skill) AS skills
FROM (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY visitor_id ORDER BY start_utc) AS visit
    FROM marked
)
GROUP BY visitor_id, visit
