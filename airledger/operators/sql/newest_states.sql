-- The kept rows of the newest poll.
SELECT * FROM kept_states WHERE poll_time = (SELECT max(poll_time) FROM bronze_states)
