WITH variants AS (
    SELECT * EXCLUDE (poll_date, ingested_at), count(*) AS copies FROM bronze_states GROUP BY ALL
), per_aircraft AS (
    SELECT poll_time, icao24, sum(copies) AS copies, count(*) AS versions FROM variants GROUP BY ALL
), per_poll AS (
    SELECT poll_time, count(DISTINCT ingested_at) AS loads,
           poll_time - lag(poll_time) OVER (ORDER BY poll_time) AS gap_seconds
    FROM bronze_states
    GROUP BY poll_time
)
SELECT poll_time, sum(copies)::BIGINT AS row_count, count(*) AS aircraft,
       count(*) FILTER (copies > 1) AS repeated_aircraft,
       count(*) FILTER (versions > 1) AS conflicting_aircraft,
       loads, gap_seconds,
       if(gap_seconds IS NULL, NULL, greatest((gap_seconds + 150) // 300 - 1, 0)) AS missed_polls
FROM per_aircraft JOIN per_poll USING (poll_time)
GROUP BY poll_time, loads, gap_seconds
