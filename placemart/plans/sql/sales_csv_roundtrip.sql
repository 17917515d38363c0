SELECT nullif(transaction_id, '') AS transaction_id, nullif(price, '') AS price,
       nullif(transfer_date, '') AS transfer_date, nullif(postcode, '') AS postcode,
       nullif(property_type, '') AS property_type, nullif(old_new, '') AS old_new, nullif(duration, '') AS duration,
       nullif(paon, '') AS paon, nullif(saon, '') AS saon, nullif(street, '') AS street,
       nullif(locality, '') AS locality, nullif(town_city, '') AS town_city, nullif(district, '') AS district,
       nullif(county, '') AS county, nullif(sale_category, '') AS sale_category,
       nullif(record_status, '') AS record_status
FROM price_paid
