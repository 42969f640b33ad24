SELECT 'phone_daily' AS table_name, answered_date AS day, loaded_at FROM phone_daily
UNION ALL SELECT 'chat_daily', chat_date, loaded_at FROM chat_daily
UNION ALL SELECT 'tasks', closed_at::DATE, loaded_at FROM tasks
UNION ALL SELECT 'chat_records', start_utc::DATE, loaded_at FROM chat_records
