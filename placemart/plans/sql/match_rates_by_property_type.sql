SELECT property_type, duration, count(*) AS n,
       count(*) FILTER (WHERE match_type = 'exact') AS n_exact,
       count(*) FILTER (WHERE match_type = 'fuzzy') AS n_fuzzy,
       count(*) FILTER (WHERE match_type = 'unmatched') AS n_unmatched,
       coalesce(round(100.0 * count(*) FILTER (WHERE match_type IN ('exact', 'fuzzy')) / nullif(count(*), 0), 2), 0) AS pct_linked,
       median(match_score) FILTER (WHERE match_type = 'fuzzy') AS median_fuzzy_score
FROM enriched GROUP BY property_type, duration
