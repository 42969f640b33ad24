-- uses: linked_email_rows
SELECT
    1 AS number_of_emails,
    CASE WHEN age <= 4 THEN 1 ELSE 0 END AS responses_under_4_days,
    CASE WHEN age <= 2 THEN 1 ELSE 0 END AS responses_under_2_days,
    closed_date,
    member_number
FROM linked_email_rows
WHERE task_status = 'completed' AND closed_date IS NOT NULL AND member_number <> '0'
