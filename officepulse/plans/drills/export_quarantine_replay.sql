-- uses: exported_chats
SELECT file_path, record_no,
    CASE
        WHEN reason IS NOT NULL THEN 'quarantined'
        WHEN concat(cell['Start (UTC)'], cell['Chat Requested Time (UTC)']) LIKE '%/%' THEN 'recovered'
        ELSE 'accepted'
    END AS outcome,
    engagement_id, chat.start_utc, chat.chat_requested_time_utc, advice_topic, survey_name, postcode,
    overall_experience, ease_of_use, found_way_forward, problem_resolved, would_recommend
FROM export_records
LEFT JOIN exported_chats AS chat USING (file_path, record_no)
