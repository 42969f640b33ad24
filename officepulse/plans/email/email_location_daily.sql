-- uses: linked_email_rows
SELECT
    closed_date,
    location_name,
    member_number,
    count(DISTINCT id) AS number_of_emails,
    count(*) FILTER (age <= 4) AS responses_under_4_days,
    count(*) FILTER (age <= 2) AS responses_under_2_days
FROM linked_email_rows
WHERE task_status = 'completed'
GROUP BY ALL
