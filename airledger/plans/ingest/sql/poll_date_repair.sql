SELECT poll_date AS old_date,
       DATE '1970-01-01' + floor(poll_time / 86400)::INT AS new_date,
       count(*) AS row_count,
       count(DISTINCT poll_time) AS polls,
       old_date != new_date AS moved
FROM bronze_states
GROUP BY old_date, new_date
