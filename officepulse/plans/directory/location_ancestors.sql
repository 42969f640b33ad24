-- Every location with itself and each location above it, stopping where a path would repeat.
WITH RECURSIVE places AS (
    SELECT DISTINCT * FROM locations
), walk AS (
    SELECT id AS location_id, id AS ancestor_id, office_group_id, member_number, [id] AS path
    FROM places
    UNION ALL
    SELECT location_id, id, places.office_group_id, places.member_number, list_append(path, id)
    FROM walk
    JOIN places ON id = walk.office_group_id
    WHERE NOT list_contains(path, id)
)
SELECT location_id, ancestor_id, member_number, len(path) - 1 AS steps,
    NOT EXISTS (SELECT 1 FROM places WHERE id = walk.office_group_id AND id <> ancestor_id)
        AS is_root
FROM walk
