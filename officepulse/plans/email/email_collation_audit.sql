-- uses: linked_task_rows
SELECT
    date_trunc('month', closed_date)::DATE AS month_start,
    member_number,
    count(*) FILTER (is_exact) AS exact_emails,
    count(*) FILTER (is_exact AND age <= 4) AS exact_in_four_days,
    count(*) FILTER (is_exact AND age <= 2) AS exact_in_two_days,
    count(*) AS loose_emails,
    count(*) FILTER (age <= 4) AS loose_in_four_days,
    count(*) FILTER (age <= 2) AS loose_in_two_days
FROM (
    SELECT *, task_status = 'completed' AND title = 'National - Email task list' AS is_exact
    FROM linked_task_rows
)
WHERE lower(rtrim(task_status, ' ')) = 'completed'
    AND lower(rtrim(title, ' ')) = 'national - email task list'
    AND closed_date IS NOT NULL
    AND member_number <> '0'
GROUP BY ALL
