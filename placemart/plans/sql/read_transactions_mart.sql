SELECT transaction_id, price, transfer_date, transfer_year, match_type, lmk_key, rgn, cell_r9 FROM tx_mart
