SELECT icao24, poll_time, previous_poll, distance_m,
       distance_m / (poll_time - previous_poll) AS implied_speed
FROM measured_steps
WHERE implied_speed > 1000
