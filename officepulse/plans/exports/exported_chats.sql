-- uses: export_records
WITH merged AS (
    SELECT file_path, record_no, result_text AS field, string_agg(cell, '' ORDER BY rule_id) AS text
    FROM export_cells
    JOIN report_rules ON kind = 'answer' AND match_text = header_name
    GROUP BY ALL
), fields AS (
    SELECT file_path, record_no, map(list(field), list(text)) AS texts FROM merged GROUP BY ALL
)
SELECT
    file_path,
    record_no,
    '' AS pk_id,
    start_utc,
    cell['Visitor ID'] AS visitor_id,
    cell['Visitor Name'] AS visitor_name,
    cell['MCS'] AS mcs,
    cell['Skill'] AS skill,
    cell['Engagement ID'] AS engagement_id,
    cell['Agent Name'] AS agent_name,
    cell['Agent Login Name'] AS agent_login_name,
    cell['Agent Full Name'] AS agent_full_name,
    cell['Agent Group'] AS agent_group,
    cell['Chat Start Reason'] AS chat_start_reason,
    cell['Chat End Reason'] AS chat_end_reason,
    chat_requested_time_utc,
    cell['Length (seconds)'] AS length_seconds,
    cell['Campaign'] AS campaign,
    cell['Target Audience'] AS target_audience,
    cell['Engagement Name'] AS engagement_name,
    cell['Country'] AS country,
    cell['State'] AS state,
    cell['City'] AS city,
    cell['ISP'] AS isp,
    cell['Organization'] AS organization,
    cell['IP Address'] AS ip_address,
    cell['Device'] AS device,
    cell['Browser'] AS browser,
    cell['Operating System'] AS operating_system,
    cell['Chat Start Page'] AS chat_start_page,
    cell['Chat Start URL'] AS chat_start_url,
    cell['Pre-Chat Survey Exists'] AS pre_chat_survey_exists,
    cell['Post-Chat Survey Exists'] AS post_chat_survey_exists,
    coalesce(nullif(left(texts['advice_topic'], 354), 'nan'), '') AS advice_topic,
    coalesce(nullif(left(texts['survey_name'], 99), 'nan'), '') AS survey_name,
    left(left(code, -3) || ' ' || right(code, 3), 40) AS postcode,
    coalesce(nullif(left(texts['overall_experience'], 99), 'nan'), '') AS overall_experience,
    coalesce(nullif(left(texts['ease_of_use'], 99), 'nan'), '') AS ease_of_use,
    coalesce(nullif(left(texts['found_way_forward'], 49), 'nan'), '') AS found_way_forward,
    coalesce(nullif(left(texts['problem_resolved'], 49), 'nan'), '') AS problem_resolved,
    coalesce(nullif(left(texts['would_recommend'], 49), 'nan'), '') AS would_recommend
FROM (
    SELECT *, replace(replace(upper(coalesce(texts['postcode'], '')), 'ẞ', 'SS'), ' ', '') AS code
    FROM export_records
    LEFT JOIN fields USING (file_path, record_no)
    WHERE reason IS NULL
)
