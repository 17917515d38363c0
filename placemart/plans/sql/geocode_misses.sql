SELECT postcode, count(*) AS n_sales, min(transfer_year) AS min_year, max(transfer_year) AS max_year
FROM stg_sales_keyed s
WHERE postcode IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_postcodes p WHERE p.postcode = s.postcode)
GROUP BY postcode
