WITH changes AS (
    SELECT icao24, poll_time, name,
           name IS DISTINCT FROM lag(name) OVER (PARTITION BY icao24 ORDER BY poll_time) AS changed
    FROM (SELECT *, upper(trim(callsign, ' ')) AS name FROM kept_states)
    WHERE name != ''
), numbered AS (
    SELECT *,
           (count(*) FILTER (changed) OVER (PARTITION BY icao24 ORDER BY poll_time))::INT AS version_no
    FROM changes
)
SELECT icao24, version_no, name AS callsign, min(poll_time) AS valid_from,
       lead(min(poll_time)) OVER (PARTITION BY icao24 ORDER BY version_no) AS valid_to,
       count(*) AS sightings
FROM numbered
GROUP BY icao24, version_no, name
