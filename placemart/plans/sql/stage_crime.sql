SELECT * FROM stg_crime
