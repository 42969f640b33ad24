-- uses: office_phone_codes, reported_phone_rows, office_email_rows, office_stems
WITH credited (office_id, answered_date, channel, volume, loaded_at) AS (
    SELECT office_id, answered_date, 'phone', number_of_calls, loaded_at
    FROM reported_phone_rows
    JOIN office_phone_codes ON code = member_number
    WHERE outbound_any IS NOT NULL AND within_office_hours IS NOT NULL
        AND duration_greater_than_31 IS NOT NULL
    UNION ALL
    SELECT office_id, closed_date, 'email', count(DISTINCT id), loaded_at
    FROM office_email_rows
    GROUP BY ALL
    UNION ALL
    SELECT office_id, chat_date, 'chat', chats, loaded_at
    FROM chat_daily
    JOIN office_stems ON contains(lca, stem)
    WHERE source_view = 'online'
)
SELECT office_id, answered_date, channel,
    coalesce(sum(volume) FILTER (loaded_at < TIMESTAMP '2022-06-02'), 0)::BIGINT AS published,
    coalesce(sum(volume), 0)::BIGINT AS restated,
    restated - published AS difference
FROM credited
WHERE answered_date BETWEEN DATE '2022-02-14' AND DATE '2022-05-31'
GROUP BY office_id, answered_date, channel
HAVING restated <> published
