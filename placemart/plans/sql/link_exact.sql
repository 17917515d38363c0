SELECT k.transaction_id, c.lmk_key, 'exact' AS match_type, 1.0::DOUBLE AS match_score
FROM sale_keys k JOIN stg_certs c ON k.postcode = c.postcode AND k.addr_key = c.addr_key
