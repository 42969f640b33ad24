-- uses: office_group_as_of
SELECT office_id, (row_number() OVER in_time)::INTEGER AS spell_no, service_group,
    lag(service_group) OVER in_time AS previous_group, spell_start, spell_end, spell_days
FROM (
    SELECT office_id, service_group, min(answered_date) AS spell_start,
        max(answered_date) AS spell_end, count(*) AS spell_days
    FROM (
        SELECT *, answered_date - (row_number() OVER (
            PARTITION BY office_id, service_group ORDER BY answered_date
        ))::INTEGER AS run
        FROM office_group_as_of
    )
    GROUP BY office_id, service_group, run
)
WINDOW in_time AS (PARTITION BY office_id ORDER BY spell_start)
