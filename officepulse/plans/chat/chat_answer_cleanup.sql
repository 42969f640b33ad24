WITH given AS (
    SELECT pk_id, unnest(answers, recursive := true), generate_subscripts(answers, 1) AS position
    FROM chat_records
), merged AS (
    SELECT pk_id, result_text AS field, string_agg(answer, '' ORDER BY rule_id, position) AS text
    FROM given
    JOIN report_rules ON kind = 'answer' AND match_text = question
    WHERE answer NOT IN (SELECT match_text FROM report_rules WHERE kind = 'null_token')
    GROUP BY ALL
), fields AS (
    SELECT pk_id, map(list(field), list(text)) AS texts FROM merged GROUP BY ALL
)
SELECT
    pk_id,
    engagement_id,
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
    FROM chat_records
    LEFT JOIN fields USING (pk_id)
)
