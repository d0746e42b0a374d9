WITH reports AS (
    SELECT icao24, poll_time, list(squawk) AS codes,
           poll_time - lag(poll_time) OVER (PARTITION BY icao24 ORDER BY poll_time) AS gap
    FROM bronze_states
    WHERE squawk IN ('7700', '7600', '7500')
    GROUP BY icao24, poll_time
), numbered AS (
    SELECT *, count(*) FILTER (gap > 900) OVER (PARTITION BY icao24 ORDER BY poll_time) AS episode
    FROM reports
)
SELECT icao24, min(poll_time) AS first_seen, max(poll_time) AS last_seen, count(*) AS polls,
       array_to_string(list_sort(list_distinct(flatten(list(codes)))), ',') AS squawks,
       max(poll_time) > (SELECT max(poll_time) - 600 FROM bronze_states) AS ongoing
FROM numbered
GROUP BY icao24, episode
