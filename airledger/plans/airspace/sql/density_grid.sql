WITH cells AS (
    SELECT *, floor(latitude * 2)::INT AS cell_y, floor(longitude * 2)::INT AS cell_x,
           floor(baro_altitude / 3000)::BIGINT AS altitude_band
    FROM positioned_states
    WHERE NOT on_ground AND isfinite(baro_altitude)
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY cell_y, cell_x, altitude_band, poll_time) AS in_poll
    FROM cells
)
SELECT cell_y, cell_x, altitude_band, count(*) AS sightings, count(DISTINCT icao24) AS aircraft,
       max(in_poll) AS peak_aircraft, avg(velocity) FILTER (isfinite(velocity)) AS mean_velocity
FROM counted
GROUP BY cell_y, cell_x, altitude_band
