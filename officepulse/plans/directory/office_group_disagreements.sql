-- uses: office_day_groups
SELECT office_id, lca, nullif(nullif(offices.service_group, 'None'), 'NULL') AS directory_group,
    reported.service_group AS reported_group, matched_by
FROM offices
JOIN office_day_groups AS reported USING (office_id)
WHERE answered_date = DATE '2022-07-01' AND directory_group IS DISTINCT FROM reported_group
