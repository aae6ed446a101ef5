SELECT * FROM {{status_daily after feed}} WHERE date BETWEEN DATE '2021-04-20' AND DATE '2021-10-19'
