WITH pairs AS (
    SELECT a.icao24, poll_time, a.squawk, b.icao24 AS neighbour_icao24,
           {distance_m(a.latitude, a.longitude, b.latitude, b.longitude)} AS distance_m
    FROM positioned_states a JOIN positioned_states b USING (poll_time)
    WHERE a.squawk IN ('7700', '7600', '7500') AND NOT b.on_ground AND a.icao24 != b.icao24
)
SELECT icao24, poll_time,
       (row_number() OVER (PARTITION BY icao24, poll_time ORDER BY distance_m, neighbour_icao24))::INT
           AS neighbour_no,
       squawk, neighbour_icao24, distance_m
FROM pairs
QUALIFY neighbour_no <= 3
