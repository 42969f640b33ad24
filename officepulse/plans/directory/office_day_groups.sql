-- uses: office_calendar
-- The group of every office on every calendar day, the run day, and any other day that has calls.
WITH days AS (
    SELECT answered_date FROM office_calendar
    UNION SELECT answered_date FROM phone_daily
    UNION SELECT DATE '2022-07-01'
), matches AS (
    SELECT office_id, 'code' AS matched_by, history.*
    FROM offices
    JOIN office_history AS history
        ON list_contains(string_split(member_number, '|'), old_membership_number)
    UNION ALL
    SELECT office_id, 'name', history.*
    FROM offices
    JOIN office_history AS history ON old_lca_name = lca
), winners AS (
    SELECT office_id, answered_date, matched_by, old_ops_group
    FROM matches
    JOIN days ON answered_date::TIMESTAMP BETWEEN start_date AND end_date
    QUALIFY row_number() OVER (PARTITION BY office_id, answered_date ORDER BY matched_by, seq) = 1
)
SELECT
    office_id,
    answered_date,
    CASE
        WHEN matched_by IS NOT NULL THEN old_ops_group
        WHEN rule_id IS NOT NULL THEN result_text
        ELSE 'Unassigned'
    END AS service_group,
    coalesce(matched_by, CASE WHEN rule_id IS NULL THEN 'default' ELSE 'override' END) AS matched_by
FROM (SELECT *, unnest((SELECT list(answered_date) FROM days)) AS answered_date FROM offices)
LEFT JOIN winners USING (office_id, answered_date)
LEFT JOIN report_rules ON kind = 'group_override' AND match_text = member_number
