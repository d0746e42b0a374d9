WITH RECURSIVE busy AS (
    SELECT floor(latitude * 4)::INT AS cell_y, floor(longitude * 4)::INT AS cell_x,
           count(*) AS sightings
    FROM positioned_states
    WHERE NOT on_ground
    GROUP BY cell_y, cell_x
    QUALIFY count(*) * count(*) OVER () >= 2 * sum(count(*)) OVER ()
), touching AS (
    SELECT [one.cell_y, one.cell_x] AS a, [other.cell_y, other.cell_x] AS b
    FROM busy one
    JOIN busy other ON abs(one.cell_y - other.cell_y) <= 1 AND abs(one.cell_x - other.cell_x) <= 1
), reached AS (
    SELECT a AS origin, a AS cell FROM touching GROUP BY a HAVING a = min(b)
    UNION
    SELECT origin, b FROM reached JOIN touching ON a = cell
), labelled AS (
    SELECT cell_y, cell_x, sightings, min(origin) AS hotspot
    FROM busy JOIN reached ON cell = [cell_y, cell_x]
    GROUP BY cell_y, cell_x, sightings
)
SELECT cell_y, cell_x, sightings, hotspot[1] AS hotspot_y, hotspot[2] AS hotspot_x,
       count(*) OVER (PARTITION BY hotspot) AS hotspot_cells,
       (sum(sightings) OVER (PARTITION BY hotspot))::BIGINT AS hotspot_sightings
FROM labelled
