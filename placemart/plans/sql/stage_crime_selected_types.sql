SELECT * FROM stg_crime WHERE crime_type IN ('Shop theft', 'Violent offence')
