WITH declared AS (
    SELECT printf('states_2026_%02d', month_no) AS partition_name FROM range(6, 12) AS t(month_no)
    UNION ALL
    SELECT 'states_default'
), filed AS (
    SELECT poll_time, poll_date, CASE
        WHEN poll_date BETWEEN '2026-06-01' AND '2026-11-30' THEN strftime(poll_date, 'states_%Y_%m')
        ELSE 'states_default'
    END AS partition_name
    FROM bronze_states
)
SELECT partition_name, count(poll_time) AS row_count, count(DISTINCT poll_time) AS polls,
       min(poll_date) AS first_date, max(poll_date) AS last_date
FROM declared LEFT JOIN filed USING (partition_name)
GROUP BY partition_name
