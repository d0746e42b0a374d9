SELECT poll_time, count(*) AS row_count, count(DISTINCT icao24) AS aircraft
FROM accepted_messages
GROUP BY poll_time
