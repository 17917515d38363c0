SELECT * FROM stg_postcodes
