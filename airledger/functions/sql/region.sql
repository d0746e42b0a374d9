(
    SELECT arg_min(box.region, priority)
    FROM region_boxes box
    WHERE $1 BETWEEN 24.4 AND 49.4 AND $2 BETWEEN -125 AND -66.9
      AND $1 >= min_lat AND $1 < max_lat AND $2 >= min_lon AND $2 < max_lon
)
