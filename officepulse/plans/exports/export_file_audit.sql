-- uses: export_records
WITH files AS (
    SELECT file_path,
        (SELECT count(*) FROM export_headers WHERE file_path = file.file_path) AS header_columns
    FROM landing_files AS file
    WHERE regexp_full_match(file_path, 'exports/[^/]*')
)
SELECT
    file_path,
    CASE WHEN header_columns = 0 THEN 'rejected' ELSE 'read' END AS status,
    header_columns,
    count(record_no) - count(reason) AS accepted,
    count(reason) AS quarantined,
    (sum(accepted) OVER (ORDER BY file_path))::BIGINT AS running_total,
    min(start_utc) FILTER (reason IS NULL) AS earliest_start,
    max(start_utc) FILTER (reason IS NULL) AS latest_start
FROM files
LEFT JOIN export_records USING (file_path)
GROUP BY file_path, header_columns
