SELECT table_name, n_rows, n_null_postcode, n_null_addr_key,
       coalesce(round(100.0 * n_null_postcode / nullif(n_rows, 0), 2), 0) AS pct_null_postcode,
       coalesce(round(100.0 * n_null_addr_key / nullif(n_rows, 0), 2), 0) AS pct_null_addr_key
FROM (
    SELECT 'sales' AS table_name, count(*) AS n_rows,
           count(*) FILTER (WHERE postcode IS NULL OR postcode = '') AS n_null_postcode,
           count(*) FILTER (WHERE addr_key IS NULL OR addr_key = '') AS n_null_addr_key
    FROM stg_sales_keyed
    UNION ALL
    SELECT 'certificates', count(*),
           count(*) FILTER (WHERE postcode IS NULL OR postcode = ''),
           count(*) FILTER (WHERE addr_key IS NULL OR addr_key = '')
    FROM stg_certs
)
