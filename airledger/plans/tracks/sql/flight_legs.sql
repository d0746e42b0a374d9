WITH linked AS (
    SELECT *, nullif(upper(trim(callsign, ' ')), '') AS name,
           if(poll_time - lag(poll_time) OVER track <= 1800, lag(on_ground) OVER track, NULL)
               AS ground_before,
           if(lead(poll_time) OVER track - poll_time <= 1800, lead(on_ground) OVER track, NULL)
               AS ground_after
    FROM kept_states
    WHERE on_ground IS NOT NULL
    WINDOW track AS (PARTITION BY icao24 ORDER BY poll_time)
), numbered AS (
    SELECT *,
           count(*) FILTER (ground_before IS NOT FALSE) OVER (PARTITION BY icao24 ORDER BY poll_time)
               AS leg
    FROM linked
    WHERE NOT on_ground
), counted AS (
    SELECT *, count(name) OVER (PARTITION BY icao24, leg, name) AS uses FROM numbered
)
SELECT icao24, min(poll_time) AS first_seen, max(poll_time) AS last_seen, count(*) AS sightings,
       first(name ORDER BY uses DESC, name) AS callsign,
       max(baro_altitude) FILTER (NOT isnan(baro_altitude)) AS max_altitude,
       bool_or(ground_before IS TRUE) AS took_off, bool_or(ground_after IS TRUE) AS landed
FROM counted
GROUP BY icao24, leg
