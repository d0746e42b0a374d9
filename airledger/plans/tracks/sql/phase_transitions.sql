WITH phases AS (
    SELECT icao24, poll_time, if(on_ground, 'ground', {flight_phase(vertical_rate)}) AS phase
    FROM kept_states
    WHERE on_ground IS NOT NULL
), steps AS (
    SELECT lag(phase) OVER track AS from_phase, phase AS to_phase
    FROM phases
    WINDOW track AS (PARTITION BY icao24 ORDER BY poll_time)
    QUALIFY poll_time - lag(poll_time) OVER track <= 900
)
SELECT from_phase, to_phase, count(*) AS step_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_phase) AS step_share
FROM steps
GROUP BY from_phase, to_phase
