SELECT force, count(*) AS n_incidents, count(cell_r7) AS n_with_cell, 100.0 * count(cell_r7) / nullif(count(*), 0) AS pct_with_cell,
       min(month) AS first_month, max(month) AS last_month,
       date_diff('month', min(month), max(month)) + 1 - count(DISTINCT month) AS n_missing_months
FROM crime_with_cells GROUP BY GROUPING SETS ((force), ())
