SELECT engagement_id, pk_id, start_utc, visitor_id, skill, loaded_at,
    coalesce(len(answers), 0)::INTEGER AS answer_count,
    count(*) OVER loads AS versions,
    min(loaded_at) OVER loads AS first_loaded_at
FROM chat_records
WHERE engagement_id IS NOT NULL
WINDOW loads AS (PARTITION BY engagement_id)
QUALIFY pk_id = max(pk_id) OVER loads
