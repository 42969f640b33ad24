SELECT pk_id, date_trunc('month', start_utc)::DATE AS month_start, engagement_id, start_utc,
    visitor_id, skill, agent_group, transcript, answers, loaded_at
FROM chat_records
