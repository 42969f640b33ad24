SELECT (row_number() OVER (ORDER BY start_utc NULLS LAST, pk_id))::INTEGER AS row_no,
    pk_id, engagement_id, start_utc, skill, agent_group
FROM chat_records
QUALIFY row_no <= 5
