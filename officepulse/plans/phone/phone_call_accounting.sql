-- uses: office_phone_codes
SELECT
    date_trunc('month', answered_date)::DATE AS month_start,
    outcome,
    count(*) AS source_rows,
    sum(calls)::BIGINT AS source_calls,
    sum(CASE WHEN outcome IN ('shared', 'counted') THEN calls * matched ELSE 0 END)::BIGINT
        AS reported_calls
FROM (
    SELECT
        answered_date,
        coalesce(number_of_calls, 0) AS calls,
        matched,
        CASE
            WHEN answered_member IN (
                SELECT match_text FROM report_rules WHERE kind = 'excluded_line'
            ) THEN 'excluded_line'
            WHEN answered_date IS NULL THEN 'no_date'
            WHEN member_number IS NULL THEN 'no_code'
            WHEN matched = 0 THEN 'unknown_code'
            WHEN outbound_any IS NULL OR within_office_hours IS NULL
                OR duration_greater_than_31 IS NULL THEN 'null_flag'
            WHEN matched > 1 THEN 'shared'
            ELSE 'counted'
        END AS outcome
    FROM (
        SELECT *, (SELECT count(*) FROM office_phone_codes WHERE code = member_number) AS matched
        FROM phone_daily
    )
)
GROUP BY 1, 2
