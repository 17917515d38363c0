SELECT count(*) AS total_rows, sum(crime_count)::BIGINT AS total_crimes, min(month_date) AS min_month,
       max(month_date) AS max_month, count(DISTINCT cell_r7) AS distinct_r7, count(DISTINCT cell_r8) AS distinct_r8,
       count(DISTINCT cell_r9) AS distinct_r9, count(DISTINCT cell_r10) AS distinct_r10,
       count(DISTINCT crime_type) AS distinct_types
FROM crime_long
