-- uses: export_headers
SELECT file_path, record_no, header_name, cell
FROM (
    SELECT file_path, record_no, unnest(cells) AS cell, generate_subscripts(cells, 1) AS position
    FROM landing_records
    WHERE record_no > 0
)
JOIN export_headers USING (file_path, position)
WHERE cell <> '' AND cell NOT IN (SELECT match_text FROM report_rules WHERE kind = 'null_token')
