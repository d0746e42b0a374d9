SELECT poll.poll_time, icao24, report.poll_time AS last_seen, squawk,
       {emergency_type(squawk)} AS emergency_type
FROM (SELECT DISTINCT poll_time FROM bronze_states) poll
JOIN bronze_states report
    ON report.poll_time > poll.poll_time - 600 AND report.poll_time <= poll.poll_time
WHERE squawk IN ('7700', '7600', '7500')
QUALIFY 1 = row_number() OVER (
    PARTITION BY poll.poll_time, icao24 ORDER BY report.poll_time DESC, squawk DESC
)
