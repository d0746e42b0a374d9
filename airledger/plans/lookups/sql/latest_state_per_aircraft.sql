WITH state AS (
    SELECT * FROM kept_states QUALIFY poll_time = max(poll_time) OVER (PARTITION BY icao24)
), place AS (
    SELECT * FROM positioned_states QUALIFY poll_time = max(poll_time) OVER (PARTITION BY icao24)
)
SELECT icao24, state.poll_time AS last_seen, state.callsign, state.on_ground, state.squawk,
       place.poll_time AS position_seen, place.latitude, place.longitude,
       max(state.poll_time) OVER () - state.poll_time AS age_seconds
FROM state LEFT JOIN place USING (icao24)
