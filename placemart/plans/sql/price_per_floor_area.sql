SELECT rgn, transfer_year, count(*) AS n,
       quantile_cont(CAST(price AS DOUBLE) / CAST(total_floor_area AS DOUBLE), 0.5) AS median_price_per_m2
FROM enriched WHERE match_type IN ('exact', 'fuzzy') AND price > 10000 AND total_floor_area > 0
GROUP BY rgn, transfer_year
