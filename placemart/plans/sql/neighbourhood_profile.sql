, sold AS (
    SELECT msoa21, transfer_year AS year, count(*) AS n, quantile_cont(price, 0.5) AS median_price,
           avg(current_energy_efficiency) AS mean_efficiency
    FROM tx_mart WHERE price > 10000 GROUP BY ALL
), area_of AS (
    SELECT lsoa21, min(msoa21) AS msoa21 FROM stg_postcodes GROUP BY lsoa21
), reported AS (
    SELECT msoa21, year, count(*) AS n FROM stg_crime JOIN area_of ON lsoa_code = lsoa21 GROUP BY ALL
), earned AS (
    SELECT msoa_code AS msoa21, financial_year AS year, net_income_median, is_interpolated
    FROM income_filled WHERE net_income_median > 1000
), places AS (
    SELECT msoa21, year FROM sold UNION SELECT msoa21, year FROM reported UNION SELECT msoa21, year FROM earned
)
SELECT msoa21, CAST(year AS INTEGER) AS year, coalesce(s.n, 0) AS n_sales, s.median_price, s.mean_efficiency,
       coalesce(r.n, CASE WHEN year IN (SELECT year FROM stg_crime WHERE year IS NOT NULL) THEN 0 END) AS n_incidents,
       e.net_income_median, e.is_interpolated, s.median_price / e.net_income_median AS price_to_income
FROM places LEFT JOIN sold s USING (msoa21, year) LEFT JOIN reported r USING (msoa21, year) LEFT JOIN earned e USING (msoa21, year)
WHERE msoa21 IS NOT NULL AND year IS NOT NULL
