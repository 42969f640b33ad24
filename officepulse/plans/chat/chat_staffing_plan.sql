-- uses: latest_chats
WITH RECURSIVE timed AS (
    SELECT skill, chat_requested_time_utc AS requested, length_seconds
    FROM latest_chats
    WHERE chat_requested_time_utc IS NOT NULL AND length_seconds > 0
), period AS (
    SELECT unnest(generate_series(min(requested)::DATE, max(requested)::DATE, INTERVAL 1 DAY)) AS day
    FROM timed
), demand AS (
    SELECT
        skill,
        isodow(requested)::INTEGER AS weekday_no,
        hour(requested)::INTEGER AS hour_of_day,
        count(*) AS chats,
        avg(length_seconds) AS mean_length_seconds,
        sum(length_seconds) / 3600 AS hours
    FROM timed
    GROUP BY ALL
), tried AS (
    SELECT * EXCLUDE (hours),
        hours / (SELECT count(*) FROM period WHERE isodow(day) = weekday_no) AS workload,
        0::BIGINT AS seats,
        1::DOUBLE AS blocking,
        0::DOUBLE AS service_level
    FROM demand
    UNION ALL
    SELECT * REPLACE (
        CASE WHEN seats > workload
            THEN 1 - seats * blocking / (seats - workload * (1 - blocking))
                * exp(-(seats - workload) * 60 / mean_length_seconds)
            ELSE 0
        END AS service_level
    )
    FROM (
        SELECT * REPLACE (
            seats + 1 AS seats, workload * blocking / (seats + 1 + workload * blocking) AS blocking
        )
        FROM tried
        WHERE service_level < 0.8
    )
)
SELECT * EXCLUDE (blocking) FROM tried WHERE service_level >= 0.8
