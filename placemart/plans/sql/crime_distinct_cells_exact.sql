SELECT year, count(DISTINCT cell_r7) AS approx_r7, count(DISTINCT cell_r8) AS approx_r8,
       count(DISTINCT cell_r9) AS approx_r9, count(DISTINCT cell_r10) AS approx_r10
FROM crime_cells GROUP BY year
