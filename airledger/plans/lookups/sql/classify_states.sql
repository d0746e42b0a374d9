SELECT icao24, poll_time,
       {flight_phase(vertical_rate)} AS phase,
       {carrier(callsign)} AS carrier,
       {region(latitude, longitude)} AS region,
       {emergency_type(squawk)} AS emergency_type,
       {source_name(position_source)} AS source_name,
       coalesce(velocity > 290 AND NOT isnan(velocity), false) AS is_likely_military
FROM bronze_states
