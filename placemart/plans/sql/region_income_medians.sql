SELECT rgn, financial_year, count(*) AS n_areas, quantile_cont(net_income_median, 0.5) AS median_income,
       avg(CAST(is_interpolated AS DOUBLE)) AS share_interpolated
FROM income_filled GROUP BY rgn, financial_year
