SELECT carrier, count(*)::INT AS flight_count
FROM (SELECT {carrier(callsign)} AS carrier FROM newest_states WHERE NOT on_ground)
GROUP BY carrier
