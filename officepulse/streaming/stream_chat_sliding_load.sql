SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, skill,
    count(DISTINCT engagement_id) AS chats,
    max(wait // 1000000) FILTER (wait >= 0) AS max_wait_seconds
FROM (
    SELECT skill, engagement_id, epoch_us(start_utc) - epoch_us(chat_requested_time_utc) AS wait,
        time_bucket(INTERVAL 15 MINUTE, start_utc) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM chat_records
    WHERE engagement_id IS NOT NULL AND start_utc IS NOT NULL
)
GROUP BY ALL
