, sums AS (
    SELECT year, cell_r8, sum(crime_count) AS n FROM crime_long WHERE year IS NOT NULL GROUP BY ALL
), cells AS (
    SELECT DISTINCT cell_r8, CAST(split_part(cell_r8, ':', 2) AS BIGINT) AS q, CAST(split_part(cell_r8, ':', 3) AS BIGINT) AS r FROM sums
), filled AS (
    SELECT y.year, c.*, coalesce(s.n, 0) AS n
    FROM (SELECT DISTINCT year FROM sums) y CROSS JOIN cells c LEFT JOIN sums s ON s.year = y.year AND s.cell_r8 = c.cell_r8
), steps(dq, dr) AS (
    VALUES (0, 0), (1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1)
), around AS (
    SELECT a.year, a.cell_r8, a.n, sum(b.n) AS n_around, count(*) AS w
    FROM filled a CROSS JOIN steps JOIN filled b ON b.year = a.year AND b.q = a.q + dq AND b.r = a.r + dr GROUP BY ALL
), scored AS (
    SELECT year, cell_r8, n, n_around,
           round((n_around - w * m) / nullif(s * sqrt((k * w - w * w) / nullif(k - 1, 0)), 0), 6) AS z_score
    FROM around JOIN (SELECT year, count(*) AS k, avg(n) AS m, stddev_pop(n) AS s FROM filled GROUP BY year) USING (year)
)
SELECT CAST(year AS INTEGER) AS year, cell_r8, CAST(n AS BIGINT) AS n_incidents, CAST(n_around AS BIGINT) AS n_around, z_score,
       coalesce(z_score >= 1.96, false) AS is_hotspot
FROM scored
