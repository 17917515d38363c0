"""Column expressions: text clean-up, tolerant casts, grid cells, address similarity."""
