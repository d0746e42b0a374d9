SELECT icao24, utc_day, count(*) AS step_count,
       sum(poll_time - previous_poll)::BIGINT AS airborne_seconds, sum(distance_m) AS distance_m
FROM measured_steps
WHERE NOT on_ground AND NOT was_on_ground AND distance_m <= 1000 * (poll_time - previous_poll)
GROUP BY icao24, utc_day
