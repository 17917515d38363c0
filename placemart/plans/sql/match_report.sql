SELECT t.*, c.crime_rows, c.crime_total FROM (
    SELECT count(*) AS total_transactions,
        count(*) FILTER (WHERE match_type = 'exact') AS n_exact,
        count(*) FILTER (WHERE match_type = 'fuzzy') AS n_fuzzy,
        count(*) FILTER (WHERE match_type = 'uprn') AS n_uprn,
        count(*) FILTER (WHERE match_type = 'unmatched') AS n_unmatched,
        count(*) FILTER (WHERE lat IS NOT NULL) AS n_geocoded,
        count(*) FILTER (WHERE cell_r9 IS NOT NULL) AS n_with_cell,
        coalesce(round(100.0 * count(*) FILTER (WHERE match_type IN ('exact', 'fuzzy')) / nullif(count(*), 0), 2), 0) AS pct_matched,
        coalesce(round(100.0 * count(*) FILTER (WHERE lat IS NOT NULL) / nullif(count(*), 0), 2), 0) AS pct_geocoded,
        coalesce(round(100.0 * count(*) FILTER (WHERE cell_r9 IS NOT NULL) / nullif(count(*), 0), 2), 0) AS pct_with_cell,
        min(transfer_date) AS min_date, max(transfer_date) AS max_date
    FROM tx_mart
) t, (
    SELECT CASE WHEN count(*) > 0 THEN count(*) END AS crime_rows,
           CASE WHEN count(*) > 0 THEN sum(crime_count) END::BIGINT AS crime_total
    FROM crime_long
) c
