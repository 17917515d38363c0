SELECT cell_r8, transfer_year, count(*) AS n_sales, quantile_cont(price, 0.5) AS median_price,
       min(price) AS min_price, max(price) AS max_price
FROM tx_mart WHERE cell_r8 IS NOT NULL GROUP BY cell_r8, transfer_year
