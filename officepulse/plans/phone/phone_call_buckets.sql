-- uses: office_phone_codes, reported_phone_rows
SELECT
    office_id,
    answered_date,
    coalesce(sum(calls) FILTER (NOT outbound AND in_hours AND NOT long), 0)::BIGINT
        AS no_of_inbound_within_office_hours_short_duration_calls,
    coalesce(sum(calls) FILTER (NOT outbound AND in_hours AND long), 0)::BIGINT
        AS no_of_inbound_within_office_hours_long_duration_calls,
    coalesce(sum(calls) FILTER (NOT outbound AND NOT in_hours AND NOT long), 0)::BIGINT
        AS no_of_inbound_outside_office_hours_short_duration_calls,
    coalesce(sum(calls) FILTER (NOT outbound AND NOT in_hours AND long), 0)::BIGINT
        AS no_of_inbound_outside_office_hours_long_duration_calls,
    coalesce(sum(calls) FILTER (outbound AND in_hours AND NOT long), 0)::BIGINT
        AS no_of_outbound_within_office_hours_short_duration_calls,
    coalesce(sum(calls) FILTER (outbound AND in_hours AND long), 0)::BIGINT
        AS no_of_outbound_within_office_hours_long_duration_calls,
    coalesce(sum(calls) FILTER (outbound AND NOT in_hours AND NOT long), 0)::BIGINT
        AS no_of_outbound_outside_office_hours_short_duration_calls,
    coalesce(sum(calls) FILTER (outbound AND NOT in_hours AND long), 0)::BIGINT
        AS no_of_outbound_outside_office_hours_long_duration_calls
FROM (
    SELECT office_id, answered_date, number_of_calls AS calls, outbound_any AS outbound,
        within_office_hours AS in_hours, duration_greater_than_31 AS long
    FROM reported_phone_rows
    JOIN office_phone_codes ON code = member_number
    WHERE answered_date IS NOT NULL
)
GROUP BY ALL
