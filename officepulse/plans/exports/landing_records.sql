-- The records of the export files and contact sheets; record 0 is the header. Splitting at quotes
-- leaves every second piece outside them, and only there do separators and line ends count.
WITH files AS (
    SELECT
        file_path,
        CASE WHEN file_path LIKE 'exports/%' THEN ',' ELSE chr(9) END AS separator,
        CASE WHEN file_path LIKE 'exports/%' THEN 9 ELSE 2 END AS first_line,
        string_split(replace(file_text, chr(13) || chr(10), chr(10)), chr(10)) AS lines,
        string_split(array_to_string(lines[first_line:], chr(10)), '"') AS pieces
    FROM landing_files
    WHERE regexp_full_match(file_path, '(exports|contacts)/[^/]*')
), marked AS (
    SELECT file_path, string_agg(CASE
        WHEN position % 2 = 0 THEN chr(29) || piece
        WHEN piece = '' AND position NOT IN (1, piece_count) THEN '"'
        ELSE replace(replace(piece, separator, chr(31)), chr(10), chr(30))
    END, '' ORDER BY position) AS text
    FROM (
        SELECT file_path, separator, len(pieces) AS piece_count, unnest(pieces) AS piece,
            generate_subscripts(pieces, 1) AS position
        FROM files
    )
    GROUP BY file_path
)
SELECT file_path, generate_subscripts(records, 1) - 1 AS record_no,
    string_split(replace(unnest(records), chr(29), ''), chr(31)) AS cells
FROM (
    SELECT file_path, list_filter(string_split(text, chr(30)), lambda r: r <> '') AS records
    FROM marked
)
