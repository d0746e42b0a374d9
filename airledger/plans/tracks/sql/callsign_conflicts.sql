WITH conflicts AS (
    SELECT utc_day, poll_time, upper(trim(callsign, ' ')) AS name, count(*) AS aircraft
    FROM kept_states
    WHERE NOT on_ground AND icao24 NOT IN ('', 'ffffff') AND length(name) >= 4
    GROUP BY ALL
    HAVING aircraft > 1
)
SELECT utc_day, name AS callsign, count(*) AS polls, max(aircraft) AS peak_aircraft,
       min(poll_time) AS first_seen, max(poll_time) AS last_seen
FROM conflicts
GROUP BY utc_day, name
