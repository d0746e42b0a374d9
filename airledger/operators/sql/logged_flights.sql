WITH linked AS (
    SELECT *, nullif(upper(trim(callsign, ' ')), '') AS name,
           abs(latitude) <= 90 AND abs(longitude) <= 180 AS on_globe,
           struct_pack(poll_time, on_ground, latitude := if(on_globe, latitude, NULL),
                       longitude := if(on_globe, longitude, NULL)) AS fix,
           if(poll_time - lag(poll_time) OVER track <= 1800, lag(fix) OVER track, NULL) AS earlier,
           if(lead(poll_time) OVER track - poll_time <= 1800, lead(fix) OVER track, NULL) AS later
    FROM kept_states
    WHERE on_ground IS NOT NULL
    WINDOW track AS (PARTITION BY icao24 ORDER BY poll_time)
), numbered AS (
    SELECT *, count(*) FILTER (earlier.on_ground IS NOT FALSE) OVER track AS flight
    FROM linked
    WHERE NOT on_ground
    WINDOW track AS (PARTITION BY icao24 ORDER BY poll_time)
), flights AS (
    SELECT icao24, min(poll_time) AS first_seen, max(poll_time) AS last_seen, count(*) AS sightings,
           first(name ORDER BY uses DESC, name) AS callsign,
           max(earlier) FILTER (earlier.on_ground) AS departure,
           max(later) FILTER (later.on_ground) AS arrival
    FROM (SELECT *, count(name) OVER (PARTITION BY icao24, flight, name) AS uses FROM numbered)
    GROUP BY icao24, flight
)
SELECT icao24, first_seen, last_seen, sightings, callsign,
       departure.poll_time IS NOT NULL AS took_off, arrival.poll_time IS NOT NULL AS landed,
       {airfield_at(departure.latitude, departure.longitude)} AS origin_id,
       {airfield_at(arrival.latitude, arrival.longitude)} AS destination_id,
       departure.poll_time AS departed_at, arrival.poll_time AS arrived_at
FROM flights
