-- uses: office_day_groups
SELECT * FROM office_day_groups WHERE answered_date BETWEEN DATE '2021-06-01' AND DATE '2022-06-30'
