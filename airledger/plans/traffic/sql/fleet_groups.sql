WITH RECURSIVE uses AS (
    SELECT DISTINCT icao24,
           if(length(trim(callsign, ' ')) >= 4, upper(trim(callsign, ' ')), NULL) AS name
    FROM bronze_states
    WHERE icao24 NOT IN ('', 'ffffff')
), links AS (
    SELECT DISTINCT one.icao24 AS a, other.icao24 AS b FROM uses one JOIN uses other USING (name)
), reached AS (
    SELECT icao24, icao24 AS member FROM uses
    UNION
    SELECT icao24, b FROM reached JOIN links ON a = member
)
SELECT icao24, min(member) AS group_icao24, count(*) AS group_size,
       (SELECT count(name) FROM uses WHERE uses.icao24 = reached.icao24) AS callsigns
FROM reached
GROUP BY icao24
