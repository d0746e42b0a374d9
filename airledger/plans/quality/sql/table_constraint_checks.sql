WITH history AS (
    SELECT 'bronze_states' AS table_name, count(*) AS checked_rows,
           count(*) FILTER (
               icao24 IS NULL OR poll_time IS NULL OR poll_date IS NULL OR ingested_at IS NULL
           ) AS required,
           count(*) FILTER ({too_long()}) AS too_long,
           count(*) - count(DISTINCT (icao24, poll_time)) AS repeated_key,
           count(*) FILTER (NOT regexp_full_match(squawk, '[0-7][0-7][0-7][0-7]')) AS bad_squawk,
           count(*) FILTER (position_source NOT BETWEEN 0 AND 3) AS bad_source
    FROM bronze_states
), board AS (
    SELECT 'emergency_board' AS table_name, count(*) AS checked_rows,
           count(*) FILTER (
               icao24 IS NULL OR squawk IS NULL OR emergency_type IS NULL
               OR last_seen_at IS NULL OR updated_at IS NULL
           ) AS required,
           count(*) FILTER (
               length(icao24) > 10 OR length(callsign) > 20 OR length(squawk) > 4
               OR length(emergency_type) > 30
           ) AS too_long,
           count(*) - count(DISTINCT [icao24]) AS repeated_key,
           count(*) FILTER ((emergency_type = {emergency_type(squawk)}) IS NOT TRUE) AS bad_type
    FROM emergency_board
)
SELECT table_name, rule_name, checked_rows, bad_rows
FROM (SELECT * FROM history UNION ALL BY NAME SELECT * FROM board)
UNPIVOT (bad_rows FOR rule_name IN (required, too_long, repeated_key, bad_squawk, bad_source, bad_type))
