WITH daily AS (
    SELECT member_number, answered_date, isodow(answered_date) AS weekday,
        coalesce(sum(number_of_calls), 0)::BIGINT AS calls
    FROM phone_daily
    WHERE NOT outbound_any AND member_number IS NOT NULL AND answered_date IS NOT NULL
    GROUP BY ALL
), usual AS (
    SELECT member_number, weekday, median(calls::DOUBLE) AS usual_calls
    FROM daily
    GROUP BY ALL
    HAVING count(*) >= 8
), spread AS (
    SELECT member_number, weekday, usual_calls, median(abs(calls - usual_calls)) AS usual_deviation
    FROM daily
    JOIN usual USING (member_number, weekday)
    GROUP BY ALL
)
SELECT member_number, answered_date, calls, usual_calls, usual_deviation
FROM daily
JOIN spread USING (member_number, weekday)
WHERE abs(calls - usual_calls) > 6 * greatest(usual_deviation, 1)
