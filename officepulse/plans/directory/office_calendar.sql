SELECT office_id, lca, member_number,
    unnest(generate_series(DATE '2020-01-01', DATE '2022-06-30', INTERVAL 1 DAY))::DATE
        AS answered_date
FROM offices
