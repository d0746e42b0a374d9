(
    SELECT first(airfield_id ORDER BY metres, airfield_id)
    FROM (
        SELECT airfield_id, {distance_m($1, $2, field.latitude, field.longitude)} AS metres
        FROM airfields field
    )
    WHERE metres <= 5000
)
