SELECT office_id,
    regexp_replace(split_part(lca, '(', 1), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS stem
FROM offices
WHERE lca IS NOT NULL
