-- uses: distinct_emails
WITH aged AS (
    SELECT member_number, age, true AS closed FROM distinct_emails WHERE task_status = 'completed'
    UNION ALL
    SELECT member_number, ((DATE '2022-07-01' - created_at::DATE) - 2 * (
        date_trunc('week', DATE '2022-07-01' + 1)::DATE
        - date_trunc('week', created_at::DATE + 1)::DATE
    ) // 7)::INTEGER, false
    FROM distinct_emails
    WHERE task_status IN ('open', 'in_progress')
), counted AS (
    SELECT member_number, greatest(age, 0) AS age_days,
        count(*) FILTER (closed) AS closed_emails,
        count(*) FILTER (NOT closed) AS waiting_emails,
        (sum(count(*)) OVER (PARTITION BY member_number ORDER BY age_days DESC))::BIGINT AS at_risk
    FROM aged
    WHERE age IS NOT NULL
    GROUP BY member_number, age_days
)
SELECT *,
    1 - product(1 - closed_emails / at_risk) OVER (PARTITION BY member_number ORDER BY age_days)
        AS closed_share
FROM counted
