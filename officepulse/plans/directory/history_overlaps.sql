SELECT
    a.seq AS seq_first,
    b.seq AS seq_second,
    a.old_membership_number AS member_number,
    greatest(a.start_date, b.start_date) AS overlap_start,
    least(a.end_date, b.end_date) AS overlap_end,
    a.old_ops_group IS DISTINCT FROM b.old_ops_group AS groups_differ
FROM office_history AS a
JOIN office_history AS b ON a.old_membership_number = b.old_membership_number AND a.seq < b.seq
WHERE a.start_date <= a.end_date AND b.start_date <= b.end_date
    AND a.start_date <= b.end_date AND b.start_date <= a.end_date
