, centres AS (
    SELECT rgn AS request_rgn, cell_r7 AS centre FROM tx_mart WHERE rgn IS NOT NULL AND cell_r7 IS NOT NULL GROUP BY rgn, cell_r7
    QUALIFY row_number() OVER (PARTITION BY rgn ORDER BY count(*) DESC, cell_r7) = 1
), windows AS (
    SELECT request_rgn, '7:' || (CAST(split_part(centre, ':', 2) AS BIGINT) + dq) || ':' || (CAST(split_part(centre, ':', 3) AS BIGINT) + dr) AS cell_r7
    FROM centres, (VALUES (0, 0), (1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1)) steps(dq, dr)
)
SELECT request_rgn, transaction_id, price, transfer_date, postcode, property_type, current_energy_rating, total_floor_area,
       lat, lon, cell_r7, cell_r10
FROM windows JOIN tx_mart USING (cell_r7)
