SELECT *
FROM chat_records
WHERE engagement_id IS NOT NULL
QUALIFY pk_id = max(pk_id) OVER (PARTITION BY engagement_id)
