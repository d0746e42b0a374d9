WITH screened AS (
    SELECT *, CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'missing_key'
        WHEN NOT is_object THEN 'corrupt'
        WHEN poll_time IS NULL AND json_type(members['poll_time']) != 'NULL' THEN 'corrupt'
        WHEN icao24 IS NULL OR poll_time IS NULL THEN 'missing_key'
        WHEN {too_long()} THEN 'too_long'
        WHEN time_position IS NULL AND json_type(members['time_position']) != 'NULL'
          OR last_contact IS NULL AND json_type(members['last_contact']) != 'NULL'
          OR longitude IS NULL AND json_type(members['longitude']) != 'NULL'
          OR latitude IS NULL AND json_type(members['latitude']) != 'NULL'
          OR baro_altitude IS NULL AND json_type(members['baro_altitude']) != 'NULL'
          OR on_ground IS NULL AND json_type(members['on_ground']) != 'NULL'
          OR velocity IS NULL AND json_type(members['velocity']) != 'NULL'
          OR true_track IS NULL AND json_type(members['true_track']) != 'NULL'
          OR vertical_rate IS NULL AND json_type(members['vertical_rate']) != 'NULL'
          OR sensors IS NULL AND json_type(members['sensors']) != 'NULL'
          OR geo_altitude IS NULL AND json_type(members['geo_altitude']) != 'NULL'
          OR spi IS NULL AND json_type(members['spi']) != 'NULL'
          OR position_source IS NULL AND json_type(members['position_source']) != 'NULL'
            THEN 'partial'
    END AS reason
    FROM decoded_messages
)
SELECT msg_partition, msg_offset, reason, reason = 'partial' AS kept_in_bronze,
       octet_length(msg_value)::INT AS value_bytes
FROM screened
WHERE reason IS NOT NULL
