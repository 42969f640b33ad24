-- uses: feed_arrivals
WITH calendar AS (
    SELECT table_name,
        unnest(generate_series(DATE '2021-06-01', DATE '2022-06-30', INTERVAL 1 DAY))::DATE AS day
    FROM unnest(['phone_daily', 'chat_daily', 'tasks']) AS feeds (table_name)
)
SELECT table_name, day AS feed_date, count(loaded_at) AS source_rows,
    median(source_rows::DOUBLE) OVER (PARTITION BY table_name, isodow(day)) AS usual_rows
FROM calendar
LEFT JOIN feed_arrivals USING (table_name, day)
GROUP BY table_name, day
QUALIFY source_rows < 0.5 * usual_rows
