SELECT cell_r7, cell_r8, cell_r9, cell_r10, year, month AS month_date, count(*) AS total_crimes,
    count(*) FILTER (WHERE crime_type = 'Anti-social conduct') AS anti_social_conduct,
    count(*) FILTER (WHERE crime_type = 'Break-in') AS break_in,
    count(*) FILTER (WHERE crime_type = 'Cycle theft') AS cycle_theft,
    count(*) FILTER (WHERE crime_type = 'Damage / arson') AS damage___arson,
    count(*) FILTER (WHERE crime_type = 'Drug offences') AS drug_offences,
    count(*) FILTER (WHERE crime_type = 'Other offence') AS other_offence,
    count(*) FILTER (WHERE crime_type = 'Public disorder') AS public_disorder,
    count(*) FILTER (WHERE crime_type = 'Shop theft') AS shop_theft,
    count(*) FILTER (WHERE crime_type = 'Street robbery') AS street_robbery,
    count(*) FILTER (WHERE crime_type = 'Theft - other') AS theft___other,
    count(*) FILTER (WHERE crime_type = 'Theft from person') AS theft_from_person,
    count(*) FILTER (WHERE crime_type = 'Vehicle offence') AS vehicle_offence,
    count(*) FILTER (WHERE crime_type = 'Violent offence') AS violent_offence,
    count(*) FILTER (WHERE crime_type = 'Weapon possession') AS weapon_possession
FROM crime_cells GROUP BY cell_r7, cell_r8, cell_r9, cell_r10, year, month
