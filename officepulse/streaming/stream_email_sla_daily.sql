-- uses: distinct_emails
SELECT closed_date, member_number, count(*) AS emails,
    count(*) FILTER (age <= 4) AS in_four_days, count(*) FILTER (age <= 2) AS in_two_days
FROM distinct_emails
WHERE task_status = 'completed' AND closed_date IS NOT NULL AND member_number <> '0'
GROUP BY ALL
