"""DataFrame operators: latest-row selection, skew-safe blocked pairing, record
linkage, grid aggregation, wide counts, series gap filling and projection."""
