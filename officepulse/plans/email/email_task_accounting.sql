-- uses: linked_email_rows
SELECT
    date_trunc('month', closed_at)::DATE AS month_start,
    CASE
        WHEN closed_at IS NULL THEN 'no_close_date'
        WHEN staff_id IS NULL THEN 'no_assignee'
        WHEN location_id IS NULL THEN 'no_location'
        WHEN parent_id IS NULL THEN 'no_parent'
        WHEN member_number IS NULL THEN 'no_code'
        WHEN member_number = '0' THEN 'placeholder_code'
        ELSE 'extracted'
    END AS outcome,
    count(DISTINCT id) AS emails,
    count(*) AS linked_rows
FROM linked_email_rows
WHERE task_status = 'completed'
GROUP BY ALL
