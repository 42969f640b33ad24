WITH covered AS (
    SELECT DISTINCT old_membership_number AS member_number, day::DATE AS day
    FROM (
        SELECT *, unnest(generate_series(start_date::DATE, end_date, INTERVAL 1 DAY)) AS day
        FROM office_history
    )
    WHERE old_membership_number IS NOT NULL AND day >= start_date
)
SELECT member_number, previous + 1 AS gap_start, day - 1 AS gap_end, day - previous - 1 AS gap_days
FROM (SELECT *, lag(day) OVER (PARTITION BY member_number ORDER BY day) AS previous FROM covered)
WHERE day - previous > 1
