SELECT utc_day, coalesce({source_name(position_source)}, 'unknown') AS source_name,
       count(*) AS sightings, count(DISTINCT icao24) AS aircraft,
       count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS without_position,
       count(*) FILTER (
           latitude IS NOT NULL AND longitude IS NOT NULL AND poll_time - time_position > 60
       ) AS stale_positions
FROM kept_states
GROUP BY utc_day, source_name
