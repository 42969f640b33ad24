SELECT *
FROM phone_daily
WHERE NOT EXISTS (
    SELECT 1 FROM report_rules WHERE kind = 'excluded_line' AND match_text = answered_member
)
