SELECT * FROM pi_national
