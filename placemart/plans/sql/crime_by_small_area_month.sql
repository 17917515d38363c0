SELECT lsoa_code, month, count(*) AS n, count(DISTINCT crime_type) AS n_types,
       count(*) FILTER (WHERE crime_id IS NULL) AS n_without_id
FROM stg_crime GROUP BY lsoa_code, month
