WITH refusing AS (
    SELECT pk_id, engagement_id
    FROM (SELECT pk_id, engagement_id, unnest(answers) AS given FROM chat_records)
    WHERE ends_with(given.question, 'May we keep sensitive details, e.g. about health?')
        AND given.answer = 'No'
), marked AS (
    SELECT *, coalesce(
        pk_id IN (SELECT pk_id FROM refusing) OR engagement_id IN (SELECT engagement_id FROM refusing),
        false
    ) AS erased
    FROM chat_records
)
SELECT pk_id, engagement_id, start_utc, skill, agent_group,
    if(erased, NULL, visitor_id) AS visitor_id,
    if(erased, NULL, visitor_name) AS visitor_name,
    if(erased, NULL, ip_address) AS ip_address,
    if(erased, NULL, transcript) AS transcript,
    list_filter(answers, lambda given: NOT erased OR starts_with(given.question, 'Exit Survey - '))
        AS answers,
    erased
FROM marked
