SELECT 1 AS singleton, count(*)::INT AS flights_in_air FROM newest_states WHERE NOT on_ground
