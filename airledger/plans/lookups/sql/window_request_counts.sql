WITH asked AS (
    SELECT request_id, begin_time, end_time, CASE
        WHEN (begin_time <= end_time) IS NOT TRUE THEN 'invalid'
        WHEN end_time::HUGEINT - begin_time > 7200 THEN 'too_long'
        ELSE 'ok'
    END AS status
    FROM track_requests
    WHERE icao24 IS NULL
)
SELECT request_id, status,
       if(status = 'ok', count(DISTINCT poll_time), NULL) AS polls,
       if(status = 'ok', count(DISTINCT icao24), NULL) AS aircraft
FROM asked LEFT JOIN bronze_states ON poll_time BETWEEN begin_time AND end_time
GROUP BY request_id, status
