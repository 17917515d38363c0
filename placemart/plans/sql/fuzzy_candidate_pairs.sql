SELECT o.transaction_id, s.lmk_key, s.postcode, s.score
FROM fz_open o JOIN fz_scored s ON o.postcode = s.postcode AND o.addr_key = s.addr_key
