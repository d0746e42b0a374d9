SELECT poll_time,
       (count(*) FILTER (NOT on_ground))::INT AS flights_in_air,
       (count(*) FILTER (on_ground))::INT AS on_ground_count,
       (count(*) FILTER (on_ground IS NULL))::INT AS unknown_count
FROM kept_states
GROUP BY poll_time
