-- uses: office_codes
WITH RECURSIVE members AS (
    SELECT 'office ' || office_id AS member, office_id, NULL::BIGINT AS seq FROM offices
    UNION ALL SELECT 'period ' || seq, NULL, seq FROM office_history
), labels (member, kind, label) AS (
    SELECT 'office ' || office_id, 'code', code FROM office_codes
    UNION ALL SELECT 'office ' || office_id, 'name', lca FROM offices
    UNION ALL SELECT 'period ' || seq, 'code', old_membership_number FROM office_history
    UNION ALL SELECT 'period ' || seq, 'name', old_lca_name FROM office_history
), reached (member, other) AS (
    SELECT member, member FROM members
    UNION
    SELECT reached.member, far.member
    FROM reached
    JOIN labels AS near ON near.member = reached.other AND near.label <> ''
    JOIN labels AS far USING (kind, label)
)
SELECT own.office_id, own.seq, min(linked.office_id) AS first_office_id,
    min(linked.seq) AS first_seq, count(*) AS cluster_members
FROM reached
JOIN members AS own USING (member)
JOIN members AS linked ON linked.member = reached.other
GROUP BY ALL
