-- uses: distinct_emails
SELECT *
FROM (
    SELECT id AS task_id, 'closed_late' AS alert, age AS age_days, member_number
    FROM distinct_emails
    WHERE task_status = 'completed'
    UNION ALL
    SELECT id, 'overdue', ((DATE '2022-07-01' - created_at::DATE) - 2 * (
        date_trunc('week', DATE '2022-07-01' + 1)::DATE
        - date_trunc('week', created_at::DATE + 1)::DATE
    ) // 7)::INTEGER, member_number
    FROM distinct_emails
    WHERE task_status IN ('open', 'in_progress')
)
WHERE age_days > 4
