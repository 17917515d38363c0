SELECT
    (SELECT count(DISTINCT msoa21) FROM tx_mart) AS n_sale_areas,
    (SELECT count(DISTINCT msoa_code) FROM stg_income) AS n_income_areas,
    (SELECT count(*) FROM (SELECT DISTINCT msoa21 FROM tx_mart WHERE msoa21 IS NOT NULL) s
        JOIN (SELECT DISTINCT msoa_code FROM stg_income) i ON s.msoa21 = i.msoa_code) AS n_overlap,
    (SELECT min(financial_year) FROM stg_income) AS min_income_year,
    (SELECT max(financial_year) FROM stg_income) AS max_income_year,
    (SELECT min(transfer_year) FROM tx_mart) AS min_sale_year,
    (SELECT max(transfer_year) FROM tx_mart) AS max_sale_year,
    (SELECT count(*) FROM pi_mart) AS mart_rows,
    (SELECT count(DISTINCT rgn) FROM pi_mart) AS mart_regions
