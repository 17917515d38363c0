SELECT CAST(rank AS INTEGER) AS rank, crime_type, n, round(100.0 * n / total, 1) AS pct FROM (
    SELECT crime_type, count(*) AS n, sum(count(*)) OVER () AS total,
           row_number() OVER (ORDER BY count(*) DESC, crime_type ASC NULLS LAST) AS rank
    FROM stg_crime GROUP BY crime_type
) WHERE rank <= 15
