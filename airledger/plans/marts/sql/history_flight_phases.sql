SELECT poll_time, {flight_phase(vertical_rate)} AS phase, count(*)::INT AS flight_count,
       count(*) / sum(count(*)) OVER (PARTITION BY poll_time) AS flight_share
FROM kept_states
WHERE NOT on_ground
GROUP BY poll_time, phase
