-- uses: export_records
WITH questions AS (
    SELECT match_text AS header_name FROM report_rules WHERE kind = 'answer'
), seen AS (
    SELECT header_name, count(DISTINCT file_path) AS files, min(modified_at) AS first_seen,
        max(modified_at) AS last_seen
    FROM export_headers
    JOIN landing_files USING (file_path)
    GROUP BY ALL
), filled AS (
    SELECT header_name, count(*) AS filled_cells
    FROM export_cells
    JOIN export_records USING (file_path, record_no)
    WHERE reason IS NULL
    GROUP BY ALL
)
SELECT
    header_name,
    CASE
        WHEN header_name IN (
            'Start (UTC)', 'Visitor ID', 'Visitor Name', 'MCS', 'Skill', 'Engagement ID',
            'Agent Name', 'Agent Login Name', 'Agent Full Name', 'Agent Group', 'Chat Start Reason',
            'Chat End Reason', 'Chat Requested Time (UTC)', 'Length (seconds)', 'Campaign',
            'Target Audience', 'Engagement Name', 'Country', 'State', 'City', 'ISP', 'Organization',
            'IP Address', 'Device', 'Browser', 'Operating System', 'Chat Start Page',
            'Chat Start URL', 'Pre-Chat Survey Exists', 'Post-Chat Survey Exists', 'Transcript'
        ) THEN 'core'
        WHEN header_name IN (SELECT header_name FROM questions) THEN 'mapped'
        ELSE 'unmapped'
    END AS header_kind,
    coalesce(files, 0) AS files,
    coalesce(filled_cells, 0) AS filled_cells,
    first_seen,
    last_seen
FROM seen
FULL JOIN questions USING (header_name)
LEFT JOIN filled USING (header_name)
