SELECT CAST(row_number() OVER (ORDER BY crime_type) AS INTEGER) AS ordinal, crime_type,
       replace(replace(replace(lower(crime_type), ' ', '_'), '-', '_'), '/', '_') AS column_name
FROM (SELECT DISTINCT crime_type FROM crime_cells WHERE crime_type IS NOT NULL)
