-- uses: export_file_audit
SELECT file_path, record_no, reason, CASE reason
    WHEN 'bad_start_time' THEN cell['Start (UTC)']
    WHEN 'bad_requested_time' THEN cell['Chat Requested Time (UTC)']
END AS bad_value
FROM export_records
WHERE reason IS NOT NULL
UNION ALL
SELECT file_path, 0, 'no_header', NULL FROM export_file_audit WHERE status = 'rejected'
