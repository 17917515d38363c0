SELECT k.transaction_id, k.postcode, k.addr_key
FROM sale_keys k
WHERE NOT EXISTS (SELECT 1 FROM stg_certs c WHERE c.postcode = k.postcode AND c.addr_key = k.addr_key)
