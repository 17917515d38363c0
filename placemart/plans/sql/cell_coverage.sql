SELECT 'transactions' AS source, count(*) AS n_rows, count(cell_r9) AS n_with_cell,
       coalesce(round(100.0 * count(cell_r9) / nullif(count(*), 0), 2), 0) AS pct_with_cell
FROM tx_mart
UNION ALL
SELECT 'incidents', count(*), count(cell_r9), coalesce(round(100.0 * count(cell_r9) / nullif(count(*), 0), 2), 0)
FROM crime_with_cells
