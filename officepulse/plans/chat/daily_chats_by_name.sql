SELECT day::DATE AS answered_date, names.lca, coalesce(sum(chats), 0)::BIGINT AS no_of_chats
FROM (
    SELECT lca, unnest(generate_series(DATE '2021-06-01', DATE '2022-07-01', INTERVAL 1 DAY)) AS day
    FROM (SELECT DISTINCT lca FROM offices)
) AS names
LEFT JOIN chat_daily
    ON chat_daily.lca = names.lca AND chat_date = day::DATE AND source_view = 'online'
GROUP BY ALL
