SELECT year, CAST(rank AS INTEGER) AS rank, cell_r8, total FROM (
    SELECT year, cell_r8, sum(crime_count)::BIGINT AS total,
           row_number() OVER (PARTITION BY year ORDER BY sum(crime_count) DESC, cell_r8) AS rank
    FROM crime_long GROUP BY year, cell_r8
) WHERE rank <= 10
