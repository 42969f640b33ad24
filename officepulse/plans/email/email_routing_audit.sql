-- uses: office_email_rows
SELECT location_name, member_number, count(DISTINCT id) AS emails,
    count(DISTINCT office_id) AS matched_offices, emails * (matched_offices - 1) AS surplus_emails
FROM (
    SELECT * FROM office_email_rows
    UNION ALL BY NAME
    SELECT * FROM linked_email_rows WHERE task_status = 'completed' AND closed_date IS NOT NULL
)
GROUP BY location_name, member_number
