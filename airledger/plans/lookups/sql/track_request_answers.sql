WITH asked AS (
    SELECT *, CASE
        WHEN (begin_time <= end_time) IS NOT TRUE THEN 'invalid'
        WHEN end_time::HUGEINT - begin_time > 2592000 THEN 'too_long'
        ELSE 'ok'
    END AS status
    FROM track_requests
    WHERE icao24 IS NOT NULL
)
SELECT request_id, status, count(poll_time) AS sightings,
       count(*) FILTER (NOT on_ground) AS airborne_sightings,
       min(poll_time) AS first_seen, max(poll_time) AS last_seen,
       max(baro_altitude) FILTER (NOT isnan(baro_altitude)) AS max_altitude
FROM asked
LEFT JOIN kept_states seen
    ON seen.icao24 = asked.icao24 AND status = 'ok' AND poll_time BETWEEN begin_time AND end_time
GROUP BY request_id, status
