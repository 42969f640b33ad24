-- uses: latest_cleaned_chats
SELECT
    grouping(month_start, skill, device)::INTEGER AS rolled_up,
    month_start, skill, device,
    count(*) AS chats,
    count(*) FILTER (pre) AS pre_chat,
    count(*) FILTER (pre AND post) AS both_surveys,
    count(*) FILTER (pre AND post AND overall_experience <> '') AS rated
FROM (
    SELECT *, date_trunc('month', start_utc)::DATE AS month_start,
        pre_chat_survey_exists = 'Yes' AS pre, post_chat_survey_exists = 'Yes' AS post
    FROM latest_cleaned_chats
)
GROUP BY CUBE (month_start, skill, device)
HAVING count(*) > 0
