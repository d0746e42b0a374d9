SELECT * EXCLUDE (updated_at),
       (SELECT max(poll_time) FROM bronze_states) - floor(epoch(last_seen_at))::BIGINT AS age_seconds
FROM emergency_board
WHERE last_seen_at > (SELECT to_timestamp(max(poll_time) - 600) FROM bronze_states)
