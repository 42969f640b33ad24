-- uses: office_stems
SELECT
    source_view,
    office_id,
    chat_date AS answered_date,
    coalesce(sum(chats), 0)::BIGINT AS no_of_chats,
    coalesce(sum(post_chat_surveys), 0)::BIGINT AS chat_surveys_answered,
    coalesce(sum(csat_very_good), 0)::BIGINT AS chat_csat_very_good,
    coalesce(sum(csat_fairly_good), 0)::BIGINT AS chat_csat_fairly_good,
    coalesce(sum(csat_neither_good_nor_poor), 0)::BIGINT AS chat_csat_neither_good_nor_poor,
    coalesce(sum(csat_fairly_poor), 0)::BIGINT AS chat_csat_fairly_poor,
    coalesce(sum(csat_very_poor), 0)::BIGINT AS chat_csat_very_poor,
    coalesce(sum(csat_satisfied), 0)::BIGINT AS chat_csat_total_satisfied
FROM chat_daily
JOIN office_stems ON contains(lca, stem)
WHERE chat_date IS NOT NULL
GROUP BY ALL
