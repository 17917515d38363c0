SELECT * FROM pi_projected
