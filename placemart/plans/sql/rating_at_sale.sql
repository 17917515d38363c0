, sold AS (
    SELECT row_number() OVER () AS sale, s.transaction_id, s.transfer_date, s.price, l.lmk_key, c.postcode, c.addr_key, c.uprn
    FROM stg_sales s LEFT JOIN stg_links l USING (transaction_id) LEFT JOIN stg_certs c ON c.lmk_key = l.lmk_key
), history AS (
    SELECT *, regexp_replace(regexp_replace(upper(concat_ws(' ', address1, address2)), '[^A-Z0-9 ]', ' ', 'g'), ' {2,}', ' ', 'g') AS addr_key
    FROM certs_typed WHERE postcode <> '' AND lodgement_date IS NOT NULL
), related AS (
    SELECT s.sale, h.* FROM sold s JOIN history h ON h.postcode = s.postcode AND h.addr_key = s.addr_key
    UNION
    SELECT s.sale, h.* FROM sold s JOIN history h ON h.uprn = s.uprn
), in_force AS (
    SELECT r.* FROM related r JOIN sold s USING (sale) WHERE r.lodgement_date <= s.transfer_date
    QUALIFY row_number() OVER (PARTITION BY r.sale ORDER BY r.lodgement_date DESC, r.lmk_key) = 1
)
SELECT s.transaction_id, s.transfer_date, s.price, s.lmk_key, f.lmk_key AS lmk_key_at_sale, f.lodgement_date AS lodged_at_sale,
       f.current_energy_rating AS rating_at_sale, f.current_energy_efficiency AS efficiency_at_sale, f.total_floor_area AS floor_area_at_sale
FROM sold s LEFT JOIN in_force f USING (sale)
