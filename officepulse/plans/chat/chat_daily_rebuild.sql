-- uses: latest_cleaned_chats
SELECT
    start_utc::DATE AS chat_date,
    agent_group AS lca,
    count(*) AS chats,
    count(*) FILTER (post_chat_survey_exists = 'Yes') AS post_chat_surveys,
    count(*) FILTER (overall_experience = 'Very good') AS csat_very_good,
    count(*) FILTER (overall_experience = 'Fairly good') AS csat_fairly_good,
    count(*) FILTER (overall_experience = 'Neither good nor poor') AS csat_neither_good_nor_poor,
    count(*) FILTER (overall_experience = 'Fairly poor') AS csat_fairly_poor,
    count(*) FILTER (overall_experience = 'Very poor') AS csat_very_poor,
    count(*) FILTER (overall_experience IN ('Very good', 'Fairly good')) AS csat_satisfied
FROM latest_cleaned_chats
WHERE start_utc IS NOT NULL
GROUP BY ALL
