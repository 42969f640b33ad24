-- uses: latest_chats
WITH seconds AS (
    SELECT agent_login_name, start_utc::DATE AS chat_date, begins,
        unnest(range(begins, begins + length_seconds)) AS second
    FROM (SELECT *, floor(epoch(start_utc))::BIGINT AS begins FROM latest_chats)
    WHERE agent_login_name IS NOT NULL AND start_utc IS NOT NULL AND length_seconds > 0
)
SELECT agent_login_name, chat_date, sum(started)::BIGINT AS chats,
    sum(running)::BIGINT AS chat_seconds, max(running) AS peak_chats, count(*) AS busy_seconds
FROM (
    SELECT agent_login_name, chat_date, second, count(*) AS running,
        count(*) FILTER (second = begins) AS started
    FROM seconds
    GROUP BY ALL
)
GROUP BY ALL
