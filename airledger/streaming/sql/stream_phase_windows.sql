SELECT floor(poll_time / 900)::BIGINT * 900 AS window_start, {flight_phase(vertical_rate)} AS phase,
       count(*) AS messages, avg(velocity) FILTER (isfinite(velocity)) AS mean_velocity
FROM accepted_messages
WHERE NOT on_ground AND msg_time <= to_timestamp(poll_time + 3600)
GROUP BY window_start, phase
