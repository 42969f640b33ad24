-- uses: office_codes
WITH directory AS (
    SELECT code, lca, nullif(nullif(service_group, 'None'), 'NULL') AS service_group
    FROM office_codes
    QUALIFY office_id = min(office_id) OVER (PARTITION BY code)
), compared AS (
    SELECT *, old_lca_name IS NOT DISTINCT FROM lca
        AND old_ops_group IS NOT DISTINCT FROM service_group AS agrees,
        code IS NOT NULL AND NOT agrees AS closes
    FROM office_history
    LEFT JOIN directory
        ON code = old_membership_number AND TIMESTAMP '2022-07-01' BETWEEN start_date AND end_date
)
SELECT seq AS source_seq, old_membership_number, old_lca_name, old_ops_group, start_date,
    CASE WHEN closes THEN TIMESTAMP '2022-06-30' ELSE end_date END AS end_date,
    CASE WHEN closes THEN 'closed' ELSE 'kept' END AS outcome
FROM compared
UNION ALL
SELECT NULL, code, lca, service_group, TIMESTAMP '2022-07-01', TIMESTAMP '2099-12-31', 'inserted'
FROM directory
ANTI JOIN (SELECT code FROM compared WHERE agrees) USING (code)
