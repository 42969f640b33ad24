-- uses: exported_chats
SELECT file_path, count(*) AS records, count(DISTINCT engagement_id) AS chats,
    count(*) FILTER (delivery = 1) AS new_chats, count(*) FILTER (delivery > 1) AS surplus_records
FROM (
    SELECT file_path, engagement_id,
        row_number() OVER (PARTITION BY engagement_id ORDER BY modified_at, file_path) AS delivery
    FROM exported_chats
    JOIN landing_files USING (file_path)
    WHERE engagement_id IS NOT NULL
)
GROUP BY ALL
