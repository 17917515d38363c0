SELECT rgn, transfer_year, n_new, n_old, median_new, median_old, median_new / nullif(median_old, 0) AS premium FROM (
    SELECT rgn, transfer_year,
           count(*) FILTER (WHERE old_new = 'Y') AS n_new, count(*) FILTER (WHERE old_new = 'N') AS n_old,
           quantile_cont(price, 0.5) FILTER (WHERE old_new = 'Y') AS median_new,
           quantile_cont(price, 0.5) FILTER (WHERE old_new = 'N') AS median_old
    FROM enriched WHERE price > 10000 AND rgn IS NOT NULL GROUP BY rgn, transfer_year
)
