WITH polls AS (
    SELECT DISTINCT poll_time FROM bronze_states
), flown AS (
    SELECT icao24, poll_time, lead(poll_time) OVER track AS next_poll
    FROM kept_states
    WHERE icao24 NOT IN ('', 'ffffff')
    WINDOW track AS (PARTITION BY icao24 ORDER BY poll_time)
    QUALIFY NOT on_ground AND NOT lead(on_ground) OVER track
), placed AS (
    SELECT floor(latitude)::INT AS cell_y, floor(longitude)::INT AS cell_x,
           next_poll - flown.poll_time AS gap,
           (SELECT count(*) FROM polls
            WHERE polls.poll_time > flown.poll_time AND polls.poll_time < next_poll) AS missed
    FROM flown ASOF LEFT JOIN positioned_states AS known
        ON flown.icao24 = known.icao24 AND flown.poll_time >= known.poll_time
)
SELECT cell_y, cell_x, count(*) AS step_count, count(*) FILTER (missed > 0) AS dropouts,
       dropouts / step_count AS dropout_share, sum(missed)::BIGINT AS missed_polls,
       max(gap) FILTER (missed > 0) AS longest_silence
FROM placed
GROUP BY cell_y, cell_x
