SELECT rgn, transfer_year, count(*) AS n, quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS median,
       quantile_cont(price, 0.75) AS p75, avg(price) AS mean_price
FROM tx_mart WHERE price > 10000 GROUP BY rgn, transfer_year
