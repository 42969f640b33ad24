-- uses: phone_call_buckets, email_office_measures, chat_office_measures
SELECT
    office_id,
    answered_date,
    coalesce(no_of_inbound_within_office_hours_long_duration_calls, 0) AS no_of_inbound_calls,
    coalesce(no_of_outbound_within_office_hours_long_duration_calls, 0) AS no_of_outbound_calls,
    coalesce(no_of_emails, 0) AS no_of_emails,
    coalesce(no_of_chats, 0) AS no_of_chats
FROM phone_call_buckets
FULL JOIN email_office_measures USING (office_id, answered_date)
FULL JOIN chat_office_measures USING (office_id, answered_date)
