-- uses: latest_chats
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_skill) AS share
FROM (
    SELECT from_skill, to_skill, count(*) AS transitions, count(DISTINCT visitor_id) AS visitors
    FROM (
        SELECT visitor_id, skill AS from_skill,
            lead(skill) OVER (PARTITION BY visitor_id ORDER BY start_utc, pk_id) AS to_skill
        FROM latest_chats
        WHERE visitor_id IS NOT NULL AND start_utc IS NOT NULL AND skill IS NOT NULL
    )
    WHERE to_skill IS NOT NULL
    GROUP BY ALL
)
