WITH edges AS (
    SELECT area_id,
           outline[i].longitude AS x0, outline[i % len(outline) + 1].longitude AS x1,
           outline[i].latitude AS y0, outline[i % len(outline) + 1].latitude AS y1
    FROM (SELECT *, generate_subscripts(outline, 1) AS i FROM region_areas WHERE len(outline) >= 3)
), met AS (
    SELECT *, (x1 - x0) * (latitude - y0) - (longitude - x0) * (y1 - y0) AS side
    FROM positioned_states JOIN edges ON latitude BETWEEN least(y0, y1) AND greatest(y0, y1)
    WHERE NOT on_ground
), placed AS (
    SELECT icao24, poll_time, utc_day, area_id
    FROM met
    GROUP BY icao24, poll_time, utc_day, area_id
    HAVING count(*) FILTER ((y0 > latitude) != (y1 > latitude) AND side * (y1 - y0) > 0) % 2 = 1
        OR bool_or(side = 0 AND longitude BETWEEN least(x0, x1) AND greatest(x0, x1))
    QUALIFY area_id = min(area_id) OVER (PARTITION BY icao24, poll_time)
)
SELECT utc_day, area_id, area_name, region, count(*) AS sightings, count(DISTINCT icao24) AS aircraft
FROM placed JOIN region_areas USING (area_id)
GROUP BY utc_day, area_id, area_name, region
