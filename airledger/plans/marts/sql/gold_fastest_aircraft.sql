SELECT (row_number() OVER (ORDER BY velocity DESC, icao24))::INT AS rank,
       icao24, nullif(trim(callsign, ' '), '') AS callsign,
       velocity AS velocity_ms, velocity > 290 AS is_likely_military
FROM newest_states
WHERE NOT isnan(velocity)
QUALIFY rank <= 10
