WITH ground_rows AS (
    SELECT utc_day, latitude AS y, longitude AS x,
           lead(poll_time) OVER track - poll_time <= 900 AND NOT lead(on_ground) OVER track AS takeoff,
           poll_time - lag(poll_time) OVER track <= 900 AND NOT lag(on_ground) OVER track AS landing
    FROM positioned_states
    WHERE on_ground IS NOT NULL
    WINDOW track AS (PARTITION BY icao24 ORDER BY poll_time)
    QUALIFY on_ground AND (takeoff OR landing)
)
SELECT airfield_id, utc_day, airfield_name,
       count(*) FILTER (takeoff) AS takeoffs, count(*) FILTER (landing) AS landings
FROM (SELECT *, {airfield_at(y, x)} AS airfield_id FROM ground_rows)
JOIN airfields USING (airfield_id)
GROUP BY airfield_id, utc_day, airfield_name
