WITH labelled AS (
    SELECT icao24, utc_day::VARCHAR AS d, {carrier(callsign)} AS c, {flight_phase(vertical_rate)} AS p
    FROM kept_states
    WHERE NOT on_ground
)
SELECT grouping(d, c, p)::INT AS rollup_level,
       coalesce(d, 'ALL') AS utc_day, coalesce(c, 'ALL') AS carrier, coalesce(p, 'ALL') AS phase,
       count(*) AS sightings, count(DISTINCT icao24) AS aircraft
FROM labelled
GROUP BY CUBE (d, c, p)
HAVING count(*) > 0
