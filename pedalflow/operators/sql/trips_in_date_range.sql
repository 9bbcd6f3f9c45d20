SELECT * FROM a_daily WHERE date BETWEEN DATE '2021-01-01' AND DATE '2022-12-31'
