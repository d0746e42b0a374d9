-- The kept rows whose coordinates lie on the globe.
SELECT * FROM kept_states WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
