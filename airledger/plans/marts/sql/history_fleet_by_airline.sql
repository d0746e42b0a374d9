SELECT poll_time, carrier, count(*)::INT AS flight_count
FROM (SELECT poll_time, {carrier(callsign)} AS carrier FROM kept_states WHERE NOT on_ground)
GROUP BY poll_time, carrier
