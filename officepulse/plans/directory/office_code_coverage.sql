-- uses: office_codes
SELECT *, CASE
    WHEN listing_offices = 0 THEN 'unlisted'
    WHEN listing_offices > 1 THEN 'shared'
    WHEN phone_rows = 0 AND case_locations = 0 THEN 'unused'
    ELSE 'ok'
END AS finding
FROM (
    SELECT
        code,
        (SELECT count(*) FROM office_codes WHERE code = used.code) AS listing_offices,
        (SELECT count(*) FROM phone_daily WHERE member_number = code) AS phone_rows,
        (SELECT count(DISTINCT id) FROM locations WHERE member_number = code) AS case_locations,
        (SELECT count(*) FROM office_history WHERE old_membership_number = code) AS history_rows
    FROM (
        SELECT code FROM office_codes
        UNION SELECT member_number FROM phone_daily
        UNION SELECT member_number FROM locations
        UNION SELECT old_membership_number FROM office_history
    ) AS used
    WHERE code <> ''
)
