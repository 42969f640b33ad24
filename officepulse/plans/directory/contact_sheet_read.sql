-- uses: landing_records
WITH names AS (
    SELECT file_path, record.record_no AS row_no,
        record.cells[list_position(header.cells, 'RD Name')] AS raw_name
    FROM landing_records AS record
    JOIN landing_records AS header USING (file_path)
    WHERE file_path LIKE 'contacts/%' AND header.record_no = 0 AND record.record_no > 0
)
SELECT *,
    regexp_replace(replace(raw_name, ',', ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS lca
FROM names AS name
WHERE row_no + 1 < (
        SELECT min(row_no) FROM names WHERE file_path = name.file_path AND raw_name = 'Consortia'
    )
    AND raw_name <> ''
    AND raw_name NOT IN (SELECT match_text FROM report_rules WHERE kind = 'null_token')
