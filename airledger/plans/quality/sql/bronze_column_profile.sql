SELECT DATE '1970-01-01' + floor(poll_time / 86400)::INT AS utc_day, column_name,
       count(*) AS row_count,
       count(*) FILTER (amount IS NULL) AS null_count,
       count(*) FILTER (NOT isfinite(amount)) AS non_finite_count,
       min(amount) FILTER (isfinite(amount)) AS min_value,
       max(amount) FILTER (isfinite(amount)) AS max_value,
       avg(amount) FILTER (isfinite(amount)) AS mean_value
FROM bronze_states
UNPIVOT INCLUDE NULLS (amount FOR column_name IN (
    longitude, latitude, baro_altitude, velocity, true_track, vertical_rate, geo_altitude
))
GROUP BY utc_day, column_name
