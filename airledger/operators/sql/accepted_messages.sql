-- The messages that belong in the history.
SELECT * EXCLUDE (msg_key, msg_value, members, is_object),
       DATE '1970-01-01' + floor(poll_time / 86400)::INT AS poll_date
FROM decoded_messages
WHERE icao24 IS NOT NULL AND poll_time IS NOT NULL AND NOT {too_long()}
