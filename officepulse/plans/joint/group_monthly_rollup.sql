-- uses: joint_daily_record
SELECT
    CASE grouping(month_start, service_group, office_id)
        WHEN 0 THEN 'office' WHEN 1 THEN 'group' WHEN 3 THEN 'month' ELSE 'network'
    END AS total_level,
    month_start,
    service_group,
    office_id,
    count(*) AS office_days,
    coalesce(sum(inbound), 0)::BIGINT AS inbound_calls,
    coalesce(sum(outbound), 0)::BIGINT AS outbound_calls,
    coalesce(sum(no_of_emails), 0)::BIGINT AS no_of_emails,
    coalesce(sum(responded_in_four_days), 0)::BIGINT AS responded_in_four_days,
    coalesce(sum(no_of_chats), 0)::BIGINT AS no_of_chats,
    coalesce(sum(chat_surveys_answered), 0)::BIGINT AS chat_surveys_answered,
    coalesce(sum(chat_csat_total_satisfied), 0)::BIGINT AS chat_csat_total_satisfied
FROM (
    SELECT *, date_trunc('month', answered_date)::DATE AS month_start,
        list_sum([*COLUMNS('no_of_inbound_.*')]) AS inbound,
        list_sum([*COLUMNS('no_of_outbound_.*')]) AS outbound
    FROM joint_daily_record
)
GROUP BY ROLLUP (month_start, service_group, office_id)
