SELECT * EXCLUDE (utc_day) FROM kept_states
