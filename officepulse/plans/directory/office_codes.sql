SELECT DISTINCT *
FROM (SELECT *, unnest(string_split(member_number, '|')) AS code FROM offices)
WHERE code <> ''
