-- uses: latest_cleaned_chats, exported_chats
SELECT engagement_id, start_utc, visitor_id, skill, agent_group, overall_experience, file_path,
    CASE WHEN engagement_id IN (SELECT engagement_id FROM latest_chats) THEN 'updated'
        ELSE 'inserted' END AS outcome
FROM exported_chats
JOIN landing_files USING (file_path)
WHERE engagement_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY engagement_id ORDER BY modified_at DESC, file_path DESC, record_no DESC
) = 1
UNION ALL
SELECT engagement_id, start_utc, visitor_id, skill, agent_group, overall_experience, NULL, 'kept'
FROM latest_cleaned_chats
ANTI JOIN exported_chats USING (engagement_id)
