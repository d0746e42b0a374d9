WITH steps AS (
    SELECT icao24, utc_day, lag(region) OVER track AS from_region, region AS to_region
    FROM (SELECT *, {region(latitude, longitude)} AS region FROM kept_states WHERE NOT on_ground)
    WHERE region IS NOT NULL
    WINDOW track AS (PARTITION BY icao24 ORDER BY poll_time)
    QUALIFY poll_time - lag(poll_time) OVER track <= 900
)
SELECT utc_day, from_region, to_region, count(*) AS crossings, count(DISTINCT icao24) AS aircraft
FROM steps
WHERE from_region != to_region
GROUP BY utc_day, from_region, to_region
