-- uses: export_cells
WITH named AS (
    SELECT file_path, record_no, map(list(header_name), list(cell)) AS cell,
        map(list(header_name), list(CASE
            WHEN regexp_full_match(cell, '(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}) \d\d:\d\d:\d\d')
            THEN try_strptime(cell, ['%Y-%m-%d %H:%M:%S', '%m/%d/%Y %H:%M:%S'])
        END)) AS moment
    FROM export_cells
    GROUP BY file_path, record_no
), widths AS (
    SELECT file_path, count(*) AS width FROM export_headers GROUP BY ALL
)
SELECT
    file_path,
    record_no,
    cell,
    moment['Start (UTC)'] AS start_utc,
    moment['Chat Requested Time (UTC)'] AS chat_requested_time_utc,
    CASE
        WHEN len(cells) > width THEN 'too_many_cells'
        WHEN cell['Start (UTC)'] IS NOT NULL AND start_utc IS NULL THEN 'bad_start_time'
        WHEN cell['Chat Requested Time (UTC)'] IS NOT NULL AND chat_requested_time_utc IS NULL
            THEN 'bad_requested_time'
    END AS reason
FROM landing_records
JOIN widths USING (file_path)
LEFT JOIN named USING (file_path, record_no)
WHERE record_no > 0
