-- uses: exported_chats
SELECT
    (SELECT count(*) FROM landing_files WHERE file_path SIMILAR TO 'exports/[^/]*') AS files,
    count(*) AS chats,
    min(start_utc) AS earliest_start,
    max(start_utc) AS latest_start
FROM exported_chats
