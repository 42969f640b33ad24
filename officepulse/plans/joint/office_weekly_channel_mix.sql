-- uses: joint_daily_record
SELECT *, calls + emails + chats AS contacts,
    (emails + chats) / nullif(contacts, 0) AS digital_share,
    contacts - lag(contacts) OVER (PARTITION BY office_id ORDER BY week_start) AS contacts_change
FROM (
    SELECT office_id, date_trunc('week', answered_date)::DATE AS week_start,
        sum(no_of_inbound_within_office_hours_long_duration_calls)::BIGINT AS calls,
        sum(no_of_emails)::BIGINT AS emails, sum(no_of_chats)::BIGINT AS chats
    FROM joint_daily_record
    GROUP BY ALL
)
