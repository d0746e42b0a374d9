SELECT icao24, poll_time, (row_number() OVER (ORDER BY poll_time))::INT AS point_no,
       callsign, latitude, longitude, baro_altitude, on_ground
FROM kept_states
WHERE icao24 = (SELECT min(icao24) FROM newest_states WHERE icao24 != '')
  AND poll_time >= (SELECT max(poll_time) - 86400 FROM bronze_states)
