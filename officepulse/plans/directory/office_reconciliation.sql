-- uses: contact_sheet_read
SELECT 'not_in_contacts' AS finding, lca
FROM offices AS office
WHERE NOT EXISTS (SELECT 1 FROM contact_sheet_read WHERE lca = office.lca)
UNION ALL
SELECT 'not_in_offices', lca
FROM contact_sheet_read AS contact
WHERE NOT EXISTS (SELECT 1 FROM offices WHERE lca = contact.lca)
UNION ALL
SELECT 'unmapped_origin', lca
FROM (SELECT lca FROM call_origins EXCEPT SELECT lca FROM offices)
