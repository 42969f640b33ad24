-- uses: chat_export_ingest
SELECT * EXCLUDE (
    advice_topic, survey_name, postcode, overall_experience, ease_of_use, found_way_forward,
    problem_resolved, would_recommend
)
FROM chat_export_ingest
