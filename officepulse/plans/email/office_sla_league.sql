-- uses: email_office_measures
WITH monthly AS (
    SELECT office_id, date_trunc('month', answered_date)::DATE AS month_start,
        sum(no_of_emails)::BIGINT AS emails, sum(responded_in_four_days)::BIGINT AS in_four_days
    FROM email_office_measures
    GROUP BY ALL
), ranked AS (
    SELECT *, in_four_days / emails AS four_day_rate,
        rank() OVER (PARTITION BY month_start ORDER BY in_four_days / emails DESC) AS sla_rank
    FROM monthly
)
SELECT ranked.*, earlier.sla_rank AS previous_rank
FROM ranked
LEFT JOIN ranked AS earlier
    ON earlier.office_id = ranked.office_id
    AND earlier.month_start = ranked.month_start - INTERVAL 1 MONTH
