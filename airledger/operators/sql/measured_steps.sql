-- Consecutive positioned rows of an aircraft that are at most 900 seconds apart.
SELECT icao24, poll_time, utc_day, on_ground,
       lag(poll_time) OVER track AS previous_poll,
       lag(on_ground) OVER track AS was_on_ground,
       {distance_m(lag(latitude) OVER track, lag(longitude) OVER track, latitude, longitude)}
           AS distance_m
FROM positioned_states
WINDOW track AS (PARTITION BY icao24 ORDER BY poll_time)
QUALIFY poll_time - previous_poll <= 900
