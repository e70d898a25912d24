SELECT * FROM {{owed_shares}} WHERE date BETWEEN '2023-04-19' AND '2023-07-12'
