SELECT * FROM income_filled
