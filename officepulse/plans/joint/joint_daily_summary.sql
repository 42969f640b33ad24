-- uses: office_day_measures
SELECT office_id, pk_id, answered_date, lca, service_group, member_number,
    no_of_inbound_within_office_hours_long_duration_calls AS no_of_inbound_calls,
    no_of_outbound_within_office_hours_long_duration_calls AS no_of_outbound_calls,
    COLUMNS('^(no_of_emails|responded_|no_of_chats|chat_)')
FROM office_day_measures
