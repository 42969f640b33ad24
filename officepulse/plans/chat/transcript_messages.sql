-- uses: latest_chats
WITH lines AS (
    SELECT engagement_id, unnest(split) AS line, generate_subscripts(split, 1) AS line_no
    FROM (SELECT engagement_id, string_split(transcript, chr(10)) AS split FROM latest_chats)
), numbered AS (
    SELECT *, count(*) FILTER (
        regexp_matches(line, '^([01]\d|2[0-3]):[0-5]\d:[0-5]\d (Visitor|Adviser|System): ')
    ) OVER (PARTITION BY engagement_id ORDER BY line_no) AS message_no
    FROM lines
), messages AS (
    SELECT engagement_id, message_no, string_agg(line, chr(10) ORDER BY line_no) AS message
    FROM numbered
    WHERE message_no > 0
    GROUP BY ALL
)
SELECT
    engagement_id,
    message_no::INTEGER AS message_no,
    regexp_extract(message, '[A-Za-z]+') AS speaker,
    (clock - first(clock) OVER (PARTITION BY engagement_id ORDER BY message_no) + 86400) % 86400
        AS offset_seconds,
    regexp_replace(message, '^.{9}[A-Za-z]+: ', '') AS message_text
FROM (SELECT *, epoch(left(message, 8)::TIME)::BIGINT AS clock FROM messages)
