-- uses: office_day_measures
SELECT * FROM office_day_measures WHERE answered_date >= DATE '2022-02-14'
