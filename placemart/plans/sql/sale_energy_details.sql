SELECT transaction_id, lmk_key, inspection_date, potential_energy_efficiency, number_heated_rooms, floor_level, co2_emiss_curr_per_floor_area,
       energy_consumption_current, mains_gas_flag, report_type, heating_cost_current, lighting_cost_current,
       hot_water_cost_current, walls_description, roof_description, mainheat_description
FROM stg_links JOIN stg_certs USING (lmk_key)
