SELECT * EXCLUDE (poll_date, ingested_at, copies, utc_day) FROM newest_states
