-- uses: linked_email_rows
SELECT office.office_id, email.*
FROM offices AS office
LEFT JOIN report_rules ON kind = 'email_name' AND match_text = office.member_number
JOIN linked_email_rows AS email ON CASE
    WHEN contains(office.member_number, '-') THEN contains(email.location_name, result_text)
    ELSE list_contains(string_split(office.member_number, '|'), email.member_number)
END
WHERE task_status = 'completed' AND closed_date IS NOT NULL
