WITH asked AS (
    SELECT *, CASE
        WHEN begin_time IS NULL OR end_time IS NULL OR begin_time > end_time THEN 'invalid'
        WHEN end_time - begin_time > 2592000 THEN 'too_long'
        ELSE 'ok'
    END AS status
    FROM track_requests
    WHERE icao24 IS NOT NULL
)
SELECT request_id,
       (count(first_seen) OVER (PARTITION BY request_id ORDER BY first_seen))::INT AS flight_no,
       status, asked.icao24, flown.* EXCLUDE (icao24, departed_at, arrived_at)
FROM asked LEFT JOIN logged_flights AS flown
    ON status = 'ok' AND asked.icao24 = flown.icao24
    AND first_seen <= end_time AND last_seen >= begin_time
