WITH polls AS (
    SELECT poll_time, list(DISTINCT icao24) AS present,
           lag(poll_time) OVER (ORDER BY poll_time) AS previous_poll,
           coalesce(lag(list(DISTINCT icao24)) OVER (ORDER BY poll_time), []) AS present_before
    FROM bronze_states
    GROUP BY poll_time
), compared AS (
    SELECT *, len(list_intersect(present, present_before)) AS stayed FROM polls
)
SELECT poll_time, previous_poll, len(present) - stayed AS appeared, stayed,
       len(present_before) - stayed AS vanished
FROM compared
