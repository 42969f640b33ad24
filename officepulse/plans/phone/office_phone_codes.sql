SELECT DISTINCT
    office_id,
    unnest(string_split(CASE WHEN rule_id IS NULL THEN member_number ELSE result_text END, '|'))
        AS code
FROM offices
LEFT JOIN report_rules ON kind = 'phone_alias' AND match_text = member_number
