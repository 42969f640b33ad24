-- uses: transcript_messages
WITH turns AS (
    SELECT *, count(*) FILTER (speaker = 'Adviser')
        OVER (PARTITION BY engagement_id ORDER BY message_no DESC) AS turn
    FROM transcript_messages
    WHERE speaker <> 'System'
), replies AS (
    SELECT engagement_id,
        arg_max(offset_seconds, message_no) - arg_min(offset_seconds, message_no) AS delay
    FROM turns
    WHERE turn > 0
    GROUP BY engagement_id, turn
    HAVING count(*) > 1
)
SELECT agent_group, skill, count(DISTINCT engagement_id) AS chats, count(*) AS replies,
    avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds
FROM replies
JOIN latest_chats USING (engagement_id)
GROUP BY ALL
