WITH flying AS (
    SELECT * FROM positioned_states WHERE NOT on_ground AND isfinite(baro_altitude)
)
SELECT poll_time, a.icao24 AS icao24_a, b.icao24 AS icao24_b,
       {distance_m(a.latitude, a.longitude, b.latitude, b.longitude)} AS distance_m,
       abs(a.baro_altitude - b.baro_altitude) AS height_gap_m
FROM flying a JOIN flying b USING (poll_time)
WHERE a.icao24 < b.icao24 AND height_gap_m < 150 AND distance_m < 1852
