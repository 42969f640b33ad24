-- uses: location_ancestors, distinct_emails
SELECT
    ancestor_id AS location_id,
    count(DISTINCT below.location_id) AS subtree_locations,
    count(email.id) FILTER (steps = 0) AS own_emails,
    count(email.id) AS subtree_emails
FROM location_ancestors AS below
LEFT JOIN distinct_emails AS email
    ON email.location_id = below.location_id AND task_status = 'completed'
GROUP BY ancestor_id
