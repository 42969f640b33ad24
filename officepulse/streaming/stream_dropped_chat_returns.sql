SELECT DISTINCT visitor_id, dropped.engagement_id AS dropped_id, dropped.start_utc AS dropped_start,
    later.engagement_id AS return_id, later.start_utc AS return_start
FROM chat_records AS dropped
JOIN chat_records AS later USING (visitor_id)
WHERE dropped.chat_end_reason = 'Connection lost'
    AND later.engagement_id <> dropped.engagement_id
    AND later.start_utc > dropped.start_utc
    AND later.start_utc <= dropped.start_utc + INTERVAL 60 MINUTE
