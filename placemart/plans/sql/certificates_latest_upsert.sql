SELECT postcode, addr_key, lmk_key, lodgement_date, current_energy_rating, total_floor_area FROM stg_certs
