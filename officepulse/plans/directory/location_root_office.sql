-- uses: location_ancestors
SELECT
    location_id,
    min(ancestor_id) FILTER (is_root) AS root_id,
    (min(steps) FILTER (is_root))::INTEGER AS depth,
    CASE WHEN bool_or(is_root) THEN arg_min(member_number, steps) FILTER (member_number <> '0') END
        AS nearest_code,
    NOT bool_or(is_root) AS in_cycle
FROM location_ancestors
GROUP BY location_id
