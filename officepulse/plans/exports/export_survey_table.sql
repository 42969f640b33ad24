-- uses: export_records
WITH asked AS (
    SELECT coalesce(list(header_name ORDER BY header_name LIKE 'Exit%', header_name), []) AS questions
    FROM (SELECT DISTINCT header_name FROM export_headers)
    WHERE regexp_matches(header_name, '^(Pre-Chat|Exit) Survey - ')
)
SELECT
    file_path,
    record_no,
    start_utc,
    cell['Visitor ID'] AS visitor_id,
    cell['Skill'] AS skill,
    cell['Engagement ID'] AS engagement_id,
    cell['Pre-Chat Survey Exists'] AS pre_chat_survey_exists,
    cell['Post-Chat Survey Exists'] AS post_chat_survey_exists,
    list_transform(questions, lambda question: cell[question]) AS answers,
    list_filter(questions, lambda question: cell[question] IS NOT NULL) AS answered_questions
FROM export_records, asked
WHERE reason IS NULL
