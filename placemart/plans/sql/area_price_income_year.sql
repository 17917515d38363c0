SELECT msoa21, year, count(*) AS n_transactions, quantile_cont(price, 0.5) AS median_price,
       min(net_income_median) AS net_income_median,
       quantile_cont(price, 0.5) / nullif(min(net_income_median), 0) AS ratio,
       bool_and(is_interpolated) AS is_interpolated
FROM pi_sales WHERE rgn IS NOT NULL AND NOT starts_with(rgn, 'S')
GROUP BY msoa21, year
