WITH gaps AS (
    SELECT *, row_number() OVER track AS place, poll_time - lag(poll_time) OVER track AS gap
    FROM positioned_states
    WHERE on_ground IS NOT NULL
    WINDOW track AS (PARTITION BY icao24 ORDER BY poll_time)
), spells AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY icao24 ORDER BY poll_time) AS spell
    FROM gaps
), trips AS (
    SELECT icao24, poll_time - lag(poll_time) OVER stops AS duration,
           lag(latitude) OVER stops AS from_y, lag(longitude) OVER stops AS from_x,
           latitude AS to_y, longitude AS to_x
    FROM spells
    WHERE on_ground
    WINDOW stops AS (PARTITION BY icao24, spell ORDER BY poll_time)
    QUALIFY place - lag(place) OVER stops > 1
), routed AS (
    SELECT *, {airfield_at(from_y, from_x)} AS origin_id, {airfield_at(to_y, to_x)} AS destination_id
    FROM trips
)
SELECT origin_id, destination_id, count(*) AS flights, count(DISTINCT icao24) AS aircraft,
       avg(duration) AS mean_seconds
FROM routed
WHERE origin_id IS NOT NULL AND destination_id IS NOT NULL
GROUP BY origin_id, destination_id
