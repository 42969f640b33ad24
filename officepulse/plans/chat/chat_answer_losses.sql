WITH widths (field, width) AS (
    VALUES ('advice_topic', 354), ('survey_name', 99), ('postcode', 40), ('overall_experience', 99),
        ('ease_of_use', 99), ('found_way_forward', 49), ('problem_resolved', 49),
        ('would_recommend', 49)
), merged AS (
    SELECT field, count(*) AS parts, sum(length(CASE
        WHEN field = 'postcode' THEN replace(replace(answer, ' ', ''), 'ß', 'SS') ELSE answer
    END)) + (field = 'postcode')::INTEGER - width AS excess
    FROM (SELECT pk_id, unnest(answers, recursive := true) FROM chat_records)
    JOIN report_rules ON kind = 'answer' AND match_text = question
    JOIN widths ON field = result_text
    WHERE answer NOT IN (SELECT match_text FROM report_rules WHERE kind = 'null_token')
    GROUP BY pk_id, field, width
)
SELECT field, count(*) AS answered, count(*) FILTER (parts > 1) AS glued,
    count(*) FILTER (excess > 0) AS truncated, sum(greatest(excess, 0))::BIGINT AS lost_characters
FROM merged
GROUP BY ALL
