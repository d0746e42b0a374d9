SELECT icao24, count(*) AS sightings, count(*) FILTER (velocity > 290) AS fast_sightings,
       max(velocity) AS top_velocity,
       first(poll_time ORDER BY velocity DESC, poll_time) AS top_poll,
       min(poll_time) FILTER (velocity > 290) AS first_fast,
       max(poll_time) FILTER (velocity > 290) AS last_fast
FROM kept_states
WHERE NOT isnan(velocity)
GROUP BY icao24
HAVING fast_sightings > 0
