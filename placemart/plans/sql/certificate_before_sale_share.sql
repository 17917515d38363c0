SELECT transfer_year, count(*) AS n_linked,
       count(*) FILTER (WHERE cert_before_sale) AS n_before,
       count(*) FILTER (WHERE NOT cert_before_sale) AS n_after,
       count(*) FILTER (WHERE cert_before_sale IS NULL) AS n_unknown,
       coalesce(round(100.0 * count(*) FILTER (WHERE cert_before_sale) / nullif(count(*), 0), 2), 0) AS pct_before
FROM enriched WHERE match_type IN ('exact', 'fuzzy') GROUP BY transfer_year
