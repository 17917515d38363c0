SELECT * FROM pi_fit
