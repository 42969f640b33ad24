-- uses: joint_daily_record
WITH days AS (
    SELECT office_id, answered_date, unnest(['phone', 'email', 'chat']) AS channel,
        unnest([list_distinct(calls) = [0], no_of_emails = 0, no_of_chats = 0]) AS idle
    FROM (SELECT *, [*COLUMNS('.*_duration_calls')] AS calls FROM joint_daily_record)
    WHERE isodow(answered_date) <= 5
)
SELECT office_id, channel, min(answered_date) AS first_day, max(answered_date) AS last_day,
    count(*) AS weekdays, max(answered_date) = DATE '2022-06-30' AS ongoing
FROM (
    SELECT *, count(*) FILTER (NOT idle)
        OVER (PARTITION BY office_id, channel ORDER BY answered_date) AS streak
    FROM days
)
WHERE idle
GROUP BY office_id, channel, streak
HAVING count(*) >= 5
