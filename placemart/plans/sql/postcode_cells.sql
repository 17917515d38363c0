SELECT postcode, lat, lon, cell_r7, cell_r8, cell_r9, cell_r10 FROM pc_cells
