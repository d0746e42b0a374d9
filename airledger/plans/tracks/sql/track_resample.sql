WITH steps AS (
    SELECT icao24, poll_time AS t1, latitude AS y1, longitude AS x1,
           if(isnan(baro_altitude), NULL, baro_altitude) AS z1,
           lag(poll_time) OVER track AS t0, lag(latitude) OVER track AS y0,
           lag(longitude) OVER track AS x0, lag(z1) OVER track AS z0
    FROM positioned_states
    WINDOW track AS (PARTITION BY icao24 ORDER BY poll_time)
    QUALIFY t1 - t0 <= 900
), inside AS (
    SELECT *, unnest(range((floor(t0 / 300)::BIGINT + 1) * 300, t1, 300)) AS grid_time FROM steps
)
SELECT icao24, poll_time AS grid_time, latitude, longitude, baro_altitude, false AS interpolated
FROM positioned_states
WHERE poll_time % 300 = 0
UNION ALL
SELECT icao24, grid_time,
       y0 + (y1 - y0) * (grid_time - t0) / (t1 - t0),
       x0 + (x1 - x0) * (grid_time - t0) / (t1 - t0),
       z0 + (z1 - z0) * (grid_time - t0) / (t1 - t0),
       true
FROM inside
