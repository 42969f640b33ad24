-- uses: office_day_groups, phone_call_buckets, email_office_measures, chat_office_measures
SELECT office_id, '' AS pk_id, answered_date, lca, service_group, member_number,
    coalesce(COLUMNS('^(no_of|responded|chat)_.*'), 0) AS '\0'
FROM office_calendar
JOIN office_day_groups USING (office_id, answered_date)
LEFT JOIN phone_call_buckets USING (office_id, answered_date)
LEFT JOIN email_office_measures USING (office_id, answered_date)
LEFT JOIN chat_office_measures USING (office_id, answered_date)
