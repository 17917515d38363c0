SELECT release, fy_end, n, income AS sample_income, income > 5000 AND income < 150000 AS plausible FROM (
    SELECT release, fy_end, income, count(*) OVER (PARTITION BY release) AS n,
           row_number() OVER (PARTITION BY release ORDER BY income, row_no) AS pos
    FROM survey_records
) WHERE pos = greatest(1, n // 2)
