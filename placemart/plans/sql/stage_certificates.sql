SELECT * FROM stg_certs
