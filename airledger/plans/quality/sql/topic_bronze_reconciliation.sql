WITH published AS (
    SELECT icao24, poll_time, count(*) AS sent FROM accepted_messages GROUP BY ALL
), loaded AS (
    SELECT icao24, poll_time, count(*) AS kept FROM bronze_states GROUP BY ALL
)
SELECT poll_time,
       coalesce(sum(sent), 0)::BIGINT AS messages,
       coalesce(sum(kept), 0)::BIGINT AS stored_rows,
       count(sent + kept) AS in_both,
       count(*) FILTER (kept IS NULL) AS topic_only,
       count(*) FILTER (sent IS NULL) AS history_only
FROM published FULL JOIN loaded USING (icao24, poll_time)
GROUP BY poll_time
