WITH timed AS (
    SELECT poll_time,
           (epoch_us(msg_time) - (SELECT epoch_us(min(msg_time)) FROM state_messages)) // 3600000000
               AS hour_no
    FROM accepted_messages
)
SELECT least(hour_no, 3)::INT AS run_no, poll_time, count(*) AS row_count
FROM timed
WHERE hour_no NOT IN (0, 3)
GROUP BY run_no, poll_time
