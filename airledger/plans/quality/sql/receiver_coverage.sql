WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY icao24, poll_time) AS receivers
    FROM (SELECT DISTINCT icao24, poll_time, unnest(sensors) AS sensor_id FROM bronze_states)
    WHERE sensor_id IS NOT NULL
)
SELECT sensor_id, count(*) AS sightings, count(DISTINCT icao24) AS aircraft,
       count(*) FILTER (receivers = 1) AS sole_sightings,
       min(poll_time) AS first_seen, max(poll_time) AS last_seen
FROM heard
GROUP BY sensor_id
