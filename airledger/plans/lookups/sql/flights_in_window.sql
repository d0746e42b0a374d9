SELECT * EXCLUDE (departed_at, arrived_at)
FROM logged_flights
WHERE last_seen >= (SELECT max(poll_time) - 7200 FROM bronze_states)
