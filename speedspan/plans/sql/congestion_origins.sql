SELECT * FROM traced_cells
