-- uses: exported_chats
SELECT file_path, record_no,
    CASE WHEN modified_at < TIMESTAMP '2022-01-01' THEN 1 ELSE 2 END AS run_no,
    engagement_id, start_utc, advice_topic, survey_name, postcode, overall_experience, ease_of_use,
    found_way_forward, problem_resolved, would_recommend
FROM exported_chats
JOIN landing_files USING (file_path)
