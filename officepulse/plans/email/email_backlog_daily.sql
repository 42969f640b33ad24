-- uses: distinct_emails
SELECT member_number, day::DATE AS backlog_date, count(*) AS open_emails,
    min(created_at) AS oldest_created
FROM distinct_emails
JOIN generate_series(DATE '2021-06-01', DATE '2022-06-30', INTERVAL 1 DAY) AS days (day)
    ON created_at::DATE <= day AND (closed_date IS NULL OR closed_date > day)
GROUP BY ALL
