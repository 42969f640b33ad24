-- uses: feed_arrivals
SELECT table_name, lag_days, count(*) AS source_rows, cumulative_share
FROM (
    SELECT table_name, (loaded_at::DATE - day)::INTEGER AS lag_days,
        cume_dist() OVER (PARTITION BY table_name ORDER BY lag_days) AS cumulative_share
    FROM feed_arrivals
    WHERE day IS NOT NULL
)
GROUP BY ALL
