SELECT * FROM crime_long
