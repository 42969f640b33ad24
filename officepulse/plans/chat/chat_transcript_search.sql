SELECT pk_id, engagement_id, start_utc, skill, found[1] AS first_match, len(found) AS matches
FROM (
    SELECT *, regexp_extract_all(transcript, 'bailiff|(eviction|default) notice') AS found
    FROM chat_records
)
WHERE len(found) > 0
