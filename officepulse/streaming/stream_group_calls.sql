-- uses: phone_call_buckets, office_day_groups
SELECT answered_date, service_group, sum(COLUMNS('no_of_.*'))::BIGINT AS '\0'
FROM phone_call_buckets
JOIN office_day_groups USING (office_id, answered_date)
GROUP BY answered_date, service_group
