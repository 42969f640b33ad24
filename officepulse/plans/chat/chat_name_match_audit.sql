-- uses: office_stems
SELECT lca, chats, office_ids, len(office_ids) AS matched_offices, exact_offices,
    chats * (len(office_ids) - 1) AS surplus_chats
FROM (
    SELECT
        *,
        list_sort(ARRAY(SELECT office_id FROM office_stems WHERE contains(names.lca, stem)))
            AS office_ids,
        (SELECT count(*) FROM offices WHERE offices.lca = names.lca) AS exact_offices
    FROM (
        SELECT lca, coalesce(sum(chats), 0)::BIGINT AS chats
        FROM chat_daily
        WHERE source_view = 'online'
        GROUP BY ALL
    ) AS names
)
