-- uses: latest_chats
SELECT
    month_start,
    skill,
    (row_number() OVER (PARTITION BY month_start, skill ORDER BY chats DESC, page_url))::INTEGER
        AS page_rank,
    page_url,
    chats,
    chats / sum(chats) OVER (PARTITION BY month_start, skill) AS share
FROM (
    SELECT date_trunc('month', start_utc)::DATE AS month_start, skill,
        regexp_replace(regexp_extract(chat_start_url, '^[^?#]*'), '/+$', '') AS page_url,
        count(*) AS chats
    FROM latest_chats
    WHERE start_utc IS NOT NULL AND chat_start_url IS NOT NULL
    GROUP BY ALL
)
QUALIFY page_rank <= 5
