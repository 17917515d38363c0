SELECT financial_year, count(*) AS n_rows, count(*) FILTER (WHERE rgn IS NULL) AS n_null_rgn,
       sum(count(*)) OVER ()::BIGINT AS total_rows, min(financial_year) OVER () AS min_year,
       max(financial_year) OVER () AS max_year
FROM stg_income GROUP BY financial_year
