$1['icao24'] ->> '$' AS icao24,
$1['callsign'] ->> '$' AS callsign,
$1['origin_country'] ->> '$' AS origin_country,
{json_as_integer($1['time_position'], BIGINT)} AS time_position,
{json_as_integer($1['last_contact'], BIGINT)} AS last_contact,
{json_as_double($1['longitude'])} AS longitude,
{json_as_double($1['latitude'])} AS latitude,
{json_as_double($1['baro_altitude'])} AS baro_altitude,
{json_as_boolean($1['on_ground'])} AS on_ground,
{json_as_double($1['velocity'])} AS velocity,
{json_as_double($1['true_track'])} AS true_track,
{json_as_double($1['vertical_rate'])} AS vertical_rate,
CASE
    WHEN to_json(try_cast($1['sensors'] AS INT[]))::VARCHAR = $1['sensors']::VARCHAR
    THEN try_cast($1['sensors'] AS INT[])
END AS sensors,
{json_as_double($1['geo_altitude'])} AS geo_altitude,
$1['squawk'] ->> '$' AS squawk,
{json_as_boolean($1['spi'])} AS spi,
{json_as_integer($1['position_source'], INT)} AS position_source
