, known AS (
    SELECT l.match_type, l.match_score, c.uprn AS linked,
           coalesce(l.match_type <> 'unmatched' AND c.uprn = s.uprn, false) AS is_right,
           s.uprn IN (SELECT uprn FROM stg_certs WHERE uprn IS NOT NULL) AS certified
    FROM stg_links l
    JOIN (SELECT transaction_id, min(uprn) AS uprn FROM sale_uprns GROUP BY transaction_id) s USING (transaction_id)
    LEFT JOIN stg_certs c USING (lmk_key)
    WHERE s.uprn IS NOT NULL
), counts AS (
    SELECT match_type, CASE WHEN match_type = 'fuzzy' THEN CAST(floor(match_score + 1e-6) AS INTEGER) END AS score_from,
           count(*) AS n_sales, count(*) FILTER (is_right) AS n_right,
           count(*) FILTER (match_type <> 'unmatched' AND linked IS NOT NULL AND NOT is_right) AS n_wrong,
           count(*) FILTER (match_type <> 'unmatched' AND linked IS NULL) AS n_unknown,
           count(*) FILTER (certified AND NOT is_right) AS n_missed
    FROM known GROUP BY ALL
)
SELECT *, n_right / nullif(n_right + n_wrong, 0) AS share_right FROM counts
