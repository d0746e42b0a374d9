SELECT icao24, poll_time, callsign, squawk, {emergency_type(squawk)} AS emergency_type,
       latitude, longitude, baro_altitude, on_ground
FROM bronze_states
WHERE squawk IN ('7700', '7600', '7500')
