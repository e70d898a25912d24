SELECT * FROM {{windows_as_of DATE '2023-07-12'}}
