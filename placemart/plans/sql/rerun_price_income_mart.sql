SELECT year, rgn, median_price, median_income, n_transactions, is_interpolated, is_projected FROM pi_mart
