, originals AS (
    SELECT * FROM stg_sales_keyed WHERE record_status = 'A' AND postcode IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY transfer_date, price, postcode ASC NULLS LAST, addr_key ASC NULLS LAST) = 1
), ordered AS (
    SELECT transaction_id, postcode, addr_key, transfer_date, price,
           lag(transaction_id) OVER w AS prev_transaction_id, lag(transfer_date) OVER w AS prev_date,
           lag(price) OVER w AS prev_price
    FROM originals
    WINDOW w AS (PARTITION BY postcode, addr_key ORDER BY transfer_date, transaction_id)
)
SELECT transaction_id, postcode, addr_key, transfer_date, price, prev_transaction_id, prev_date, prev_price,
       CAST((year(transfer_date) * 12 + month(transfer_date)) - (year(prev_date) * 12 + month(prev_date)) AS INTEGER) AS months_between,
       CAST(price AS DOUBLE) / nullif(CAST(prev_price AS DOUBLE), 0) AS growth
FROM ordered WHERE prev_transaction_id IS NOT NULL
