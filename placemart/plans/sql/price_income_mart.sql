SELECT * FROM pi_mart
