, centres AS (
    SELECT cell_r9,
           CAST(split_part(cell_r9, ':', 2) AS DOUBLE) AS q, CAST(split_part(cell_r9, ':', 3) AS DOUBLE) AS r
    FROM (SELECT DISTINCT cell_r9 FROM pc_cells WHERE cell_r9 IS NOT NULL)
), centre_ll AS (
    SELECT cell_r9, degrees(0.200786 * 1.5 * r / 6371.0088) AS lat,
           0.200786 * sqrt(3) * (q + r / 2) AS x
    FROM centres
), centre_axial AS (
    SELECT cell_r9, lat, degrees(x / (6371.0088 * cos(radians(lat)))) AS lon FROM centre_ll
), parent AS (
    SELECT cell_r9,
        (sqrt(3) / 3 * (6371.0088 * radians(lon) * cos(radians(lat))) - (6371.0088 * radians(lat)) / 3) / 0.531414 AS q,
        (2.0 / 3 * (6371.0088 * radians(lat))) / 0.531414 AS r
    FROM centre_axial
), parent_round AS (
    SELECT cell_r9, q, r, -q - r AS s, floor(q + 0.5) AS rq, floor(r + 0.5) AS rr, floor(-q - r + 0.5) AS rs
    FROM parent
)
SELECT cell_r9,
    '8:' || CAST(CAST(CASE WHEN abs(rq - q) > abs(rr - r) AND abs(rq - q) > abs(rs - s) THEN -rr - rs ELSE rq END AS BIGINT) AS VARCHAR)
    || ':' || CAST(CAST(CASE WHEN abs(rq - q) > abs(rr - r) AND abs(rq - q) > abs(rs - s) THEN rr
                             WHEN abs(rs - s) > abs(rr - r) THEN rr ELSE -rq - rs END AS BIGINT) AS VARCHAR) AS parent_r8
FROM parent_round
