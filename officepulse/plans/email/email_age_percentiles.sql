-- uses: distinct_emails
SELECT
    member_number,
    month_start,
    len(ages) AS emails,
    ages[(50 * len(ages) + 99) // 100] AS p50_days,
    ages[(90 * len(ages) + 99) // 100] AS p90_days,
    ages[(99 * len(ages) + 99) // 100] AS p99_days,
    ages[-1] AS max_days
FROM (
    SELECT member_number, date_trunc('month', closed_at)::DATE AS month_start,
        list(age ORDER BY age) AS ages
    FROM distinct_emails
    WHERE task_status = 'completed' AND age IS NOT NULL
    GROUP BY ALL
)
