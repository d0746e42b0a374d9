SELECT * EXCLUDE (poll_date, ingested_at)
FROM bronze_states
WHERE poll_time >= (SELECT max(poll_time) - 7200 FROM bronze_states)
