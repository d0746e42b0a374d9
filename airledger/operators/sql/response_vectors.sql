-- Every vector of a readable response, with its elements and their typed values.
WITH vectors AS (
    SELECT response_id, poll_time,
           generate_subscripts(states, 1)::INT AS vector_no,
           json_extract(unnest(states), '$[*]') AS elements
    FROM opened_responses
    WHERE poll_time IS NOT NULL
), labelled AS (
    SELECT *, map(
        ['icao24', 'callsign', 'origin_country', 'time_position', 'last_contact', 'longitude',
         'latitude', 'baro_altitude', 'on_ground', 'velocity', 'true_track', 'vertical_rate',
         'sensors', 'geo_altitude', 'squawk', 'spi', 'position_source'],
        list_resize(coalesce(elements, []), 17)
    ) AS members
    FROM vectors
)
SELECT response_id, vector_no, coalesce(len(elements), 0) AS element_count,
       {vector_fields(members)},
       poll_time
FROM labelled
