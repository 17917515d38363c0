SELECT transaction_id, lmk_key, match_type, match_score FROM stg_links WHERE match_type = 'fuzzy'
