SELECT * FROM stg_income
