WITH newest AS (
    SELECT icao24, nullif(trim(callsign, ' '), '') AS callsign, squawk,
           {emergency_type(squawk)} AS emergency_type,
           latitude, longitude, to_timestamp(poll_time) AS last_seen_at
    FROM bronze_states state
    WHERE squawk IN ('7700', '7600', '7500')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY icao24
        ORDER BY poll_time DESC, last_contact DESC NULLS LAST, ingested_at DESC,
                 time_position DESC NULLS LAST, state.callsign DESC NULLS LAST,
                 origin_country DESC NULLS LAST, longitude DESC NULLS LAST,
                 latitude DESC NULLS LAST, baro_altitude DESC NULLS LAST, on_ground DESC NULLS LAST,
                 velocity DESC NULLS LAST, true_track DESC NULLS LAST,
                 vertical_rate DESC NULLS LAST, sensors DESC NULLS LAST,
                 geo_altitude DESC NULLS LAST, squawk DESC
    )
), changed AS (
    SELECT newest.*, if(board.icao24 IS NULL, 'inserted', 'updated') AS merge_action
    FROM newest LEFT JOIN emergency_board board ON board.icao24 = newest.icao24
    WHERE board.icao24 IS NULL OR newest.last_seen_at >= board.last_seen_at
)
SELECT * FROM changed
UNION ALL
SELECT * EXCLUDE (updated_at), 'kept' FROM emergency_board ANTI JOIN changed USING (icao24)
