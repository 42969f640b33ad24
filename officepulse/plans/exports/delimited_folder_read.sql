-- uses: numbered_headers
-- A sheet's header is its second line, and so is skipped, unless that line is empty.
WITH cells AS (
    SELECT file_path, record_no, unnest(cells) AS cell, generate_subscripts(cells, 1) AS position
    FROM landing_records
), named AS (
    SELECT file_path, record_no, header_name AS column_name, cell
    FROM cells JOIN numbered_headers USING (file_path, position)
    UNION ALL
    SELECT file_path, record_no + regexp_matches(file_text, '^[^\n]*\n\r?\n')::INTEGER,
        'c' || position, cell
    FROM cells JOIN landing_files USING (file_path)
    WHERE file_path LIKE 'contacts/%' AND position <= 4
)
SELECT file_path, record_no, column_name, cell AS text_value,
    CASE WHEN column_name IN ('MCS', 'Length (seconds)') AND regexp_full_match(cell, '-?[0-9]{1,18}')
        THEN cell::BIGINT
    END AS integer_value
FROM named
WHERE record_no > 0 AND cell <> ''
    AND cell NOT IN (SELECT match_text FROM report_rules WHERE kind = 'null_token')
