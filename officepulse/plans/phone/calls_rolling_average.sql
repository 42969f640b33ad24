-- uses: office_calendar, phone_call_buckets
SELECT
    *,
    CASE WHEN count(*) OVER week = 7 THEN avg(inbound_calls) OVER week END AS mean_7_days,
    CASE WHEN count(*) OVER month = 28 THEN avg(inbound_calls) OVER month END AS mean_28_days
FROM (
    SELECT office_id, answered_date,
        coalesce(list_sum([*COLUMNS('no_of_inbound_.*')]), 0)::BIGINT AS inbound_calls
    FROM office_calendar
    LEFT JOIN phone_call_buckets USING (office_id, answered_date)
    WHERE answered_date >= DATE '2021-06-01'
)
WINDOW
    week AS (PARTITION BY office_id ORDER BY answered_date ROWS 6 PRECEDING),
    month AS (PARTITION BY office_id ORDER BY answered_date ROWS 27 PRECEDING)
