SELECT day::DATE AS chat_date
FROM generate_series(DATE '2021-06-01', DATE '2022-07-01', INTERVAL 1 DAY) AS days (day)
WHERE day::DATE IN (SELECT chat_date FROM chat_daily WHERE source_view = 'online')
