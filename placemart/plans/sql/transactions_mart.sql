SELECT * FROM tx_mart
