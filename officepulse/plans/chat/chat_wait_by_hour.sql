-- uses: latest_chats
SELECT
    skill,
    isodow(chat_requested_time_utc)::INTEGER AS weekday_no,
    hour(chat_requested_time_utc)::INTEGER AS hour_of_day,
    count(*) AS chats,
    count(*) FILTER (wait <= 60) AS within_minute,
    avg(wait) AS mean_wait_seconds,
    list(wait ORDER BY wait)[(9 * count(*) + 9) // 10] AS p90_wait_seconds
FROM (
    SELECT *, (epoch_us(start_utc) - epoch_us(chat_requested_time_utc)) // 1000000 AS wait
    FROM latest_chats
    WHERE start_utc >= chat_requested_time_utc
)
GROUP BY 1, 2, 3
