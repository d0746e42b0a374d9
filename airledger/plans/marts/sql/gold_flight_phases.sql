SELECT {flight_phase(vertical_rate)} AS phase, count(*)::INT AS flight_count
FROM newest_states
WHERE NOT on_ground
GROUP BY phase
