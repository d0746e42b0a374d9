-- One row of the history per aircraft and poll, with the number of rows that it stands for.
SELECT *,
       count(*) OVER (PARTITION BY icao24, poll_time) AS copies,
       DATE '1970-01-01' + floor(poll_time / 86400)::INT AS utc_day
FROM bronze_states
QUALIFY 1 = row_number() OVER (
    PARTITION BY icao24, poll_time
    ORDER BY last_contact DESC NULLS LAST, ingested_at DESC, time_position DESC NULLS LAST,
             callsign DESC NULLS LAST, origin_country DESC NULLS LAST, longitude DESC NULLS LAST,
             latitude DESC NULLS LAST, baro_altitude DESC NULLS LAST, on_ground DESC NULLS LAST,
             velocity DESC NULLS LAST, true_track DESC NULLS LAST, vertical_rate DESC NULLS LAST,
             list_transform(sensors, lambda id: coalesce(id::BIGINT, -4294967296)) DESC NULLS LAST,
             geo_altitude DESC NULLS LAST, squawk DESC NULLS LAST, spi DESC NULLS LAST,
             position_source DESC NULLS LAST, poll_date DESC
)
