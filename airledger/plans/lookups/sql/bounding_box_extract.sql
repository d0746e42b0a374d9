SELECT icao24, poll_time, time_position, latitude, longitude, baro_altitude, on_ground
FROM bronze_states
WHERE latitude BETWEEN 24.4 AND 49.4 AND longitude BETWEEN -125 AND -66.9
