SELECT * FROM pi_mart WHERE rgn = 'E12000007' ORDER BY year DESC LIMIT 10
