, deleted AS (
    SELECT DISTINCT transaction_id FROM price_paid WHERE sale_category = 'A' AND record_status = 'D'
), versions AS (
    SELECT DISTINCT transaction_id, record_status, price, transfer_date, postcode, addr_key
    FROM stg_sales_keyed WHERE record_status IN ('A', 'C')
    QUALIFY record_status = max(record_status) OVER (PARTITION BY transaction_id)
), states AS (
    SELECT transaction_id,
           CASE WHEN transaction_id IN (FROM deleted) THEN 'deleted' WHEN count(*) > 1 THEN 'conflict'
                WHEN max(record_status) = 'C' THEN 'changed' ELSE 'original' END AS state
    FROM versions GROUP BY transaction_id
    UNION
    SELECT transaction_id, 'deleted' FROM deleted
)
SELECT s.transaction_id, s.state, v.price, v.transfer_date, v.postcode, v.addr_key
FROM states s LEFT JOIN versions v ON v.transaction_id = s.transaction_id AND s.state IN ('changed', 'original')
