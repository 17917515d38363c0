SELECT CAST(rank AS INTEGER) AS rank, postcode, n_unmatched, n_sales FROM (
    SELECT u.postcode, u.n_unmatched, s.n_sales,
           row_number() OVER (ORDER BY u.n_unmatched DESC, u.postcode) AS rank
    FROM (SELECT k.postcode, count(*) AS n_unmatched FROM stg_links l JOIN sale_keys k USING (transaction_id)
          WHERE l.match_type = 'unmatched' AND k.postcode IS NOT NULL GROUP BY k.postcode) u
    JOIN (SELECT postcode, count(*) AS n_sales FROM sale_keys WHERE postcode IS NOT NULL GROUP BY postcode) s
      ON u.postcode = s.postcode
) WHERE rank <= 20
