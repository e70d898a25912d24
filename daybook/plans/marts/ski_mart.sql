SELECT * FROM {{skis_of_all_dates}} WHERE date BETWEEN '2022-11-01' AND '2023-07-05'
