-- uses: office_email_rows
SELECT
    office_id,
    closed_date AS answered_date,
    count(DISTINCT id) AS no_of_emails,
    count(*) FILTER (age <= 4) AS responded_in_four_days,
    count(*) FILTER (age <= 2) AS responded_in_two_days
FROM office_email_rows
GROUP BY ALL
