-- uses: latest_cleaned_chats
SELECT skill, problem_resolved, count(*) AS chats, count(*) FILTER (followed) AS followed_up,
    avg(followed::INTEGER) AS repeat_rate
FROM (
    SELECT skill, problem_resolved, EXISTS (
        SELECT 1
        FROM latest_chats AS later
        WHERE later.visitor_id = chat.visitor_id
            AND later.start_utc > chat.start_utc
            AND later.start_utc <= chat.start_utc + INTERVAL 168 HOUR
    ) AS followed
    FROM latest_cleaned_chats AS chat
    WHERE visitor_id IS NOT NULL AND start_utc IS NOT NULL
)
GROUP BY ALL
