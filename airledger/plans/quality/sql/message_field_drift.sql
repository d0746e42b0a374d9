WITH names AS (
    SELECT msg_time, unnest(map_keys(members)) AS field_name FROM decoded_messages
), state_fields AS (
    SELECT column_name FROM (DESCRIBE bronze_states)
    WHERE column_name NOT IN ('poll_date', 'ingested_at')
)
SELECT field_name, count(*) AS messages,
       min(msg_time) AS first_arrival, max(msg_time) AS last_arrival,
       CASE
           WHEN field_name IN (FROM state_fields) THEN 'known'
           WHEN lower(field_name) IN (FROM state_fields) THEN 'wrong_case'
           ELSE 'unknown'
       END AS status
FROM names
GROUP BY field_name
