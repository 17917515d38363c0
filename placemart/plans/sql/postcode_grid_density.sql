SELECT p.cell_r7, p.n_postcodes, coalesce(s.n_sales, 0) AS n_sales
FROM (SELECT cell_r7, count(*) AS n_postcodes FROM pc_cells WHERE cell_r7 IS NOT NULL GROUP BY cell_r7) p
LEFT JOIN (SELECT cell_r7, count(*) AS n_sales FROM tx_mart WHERE cell_r7 IS NOT NULL GROUP BY cell_r7) s
  ON p.cell_r7 = s.cell_r7
