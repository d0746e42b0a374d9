WITH lags AS (
    SELECT floor(poll_time / 3600)::BIGINT * 3600 AS hour_start,
           floor(epoch(ingested_at))::BIGINT - poll_time AS delay
    FROM bronze_states
)
SELECT hour_start, count(*) AS row_count, count(*) FILTER (delay > 600) AS late_rows,
       list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS median_lag,
       list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_lag,
       max(delay) AS max_lag
FROM lags
GROUP BY hour_start
