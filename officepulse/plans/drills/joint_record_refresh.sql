-- uses: joint_daily_record, feed_arrivals
SELECT *, CASE
    WHEN answered_date >= DATE '2022-06-01' OR answered_date IN (
        SELECT day
        FROM feed_arrivals
        WHERE table_name <> 'chat_records' AND loaded_at >= TIMESTAMP '2022-06-02'
    ) THEN DATE '2022-07-01'
    ELSE DATE '2022-06-01'
END AS refreshed_on
FROM joint_daily_record
