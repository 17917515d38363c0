SELECT transaction_id, price, transfer_date, postcode, addr_key, sale_category FROM stg_sales_keyed
