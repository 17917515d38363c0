SELECT * FROM stg_links
