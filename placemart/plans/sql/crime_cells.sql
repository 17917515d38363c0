SELECT * FROM crime_cells
