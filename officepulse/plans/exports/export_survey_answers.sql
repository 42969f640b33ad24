-- uses: export_records
SELECT file_path, record_no, header_name, split_part(header_name, ' - ', 1) AS stage,
    record.cell['Engagement ID'] AS engagement_id, start_utc, export_cells.cell AS answer
FROM export_cells
JOIN export_records AS record USING (file_path, record_no)
WHERE reason IS NULL AND regexp_matches(header_name, '^(Pre-Chat|Exit) Survey - ')
