SELECT transaction_id, price, transfer_date, transfer_year, transfer_month, postcode, property_type, old_new,
       duration, paon, saon, street, town_city, district, county, sale_category, addr_key
FROM stg_sales_keyed
