-- uses: landing_records
-- Names are taken from left to right. One that is taken already gains the count of its repeats and
-- is tried again.
WITH RECURSIVE attempts AS (
    SELECT file_path, cells, 1 AS position, cells[1] AS name, []::VARCHAR[] AS tried
    FROM landing_records
    WHERE file_path LIKE 'exports/%' AND record_no = 0
    UNION ALL
    SELECT file_path, cells, position + (repeats = 0)::INTEGER,
        CASE WHEN repeats = 0 THEN cells[position + 1] ELSE name || '.' || repeats END,
        list_append(tried, name)
    FROM (SELECT *, len(list_filter(tried, lambda other: other = name)) AS repeats FROM attempts)
    WHERE repeats > 0 OR position < len(cells)
)
SELECT file_path, position, name AS header_name, list_contains(cells, 'Start (UTC)') AS recognised
FROM attempts
WHERE NOT list_contains(tried, name)
