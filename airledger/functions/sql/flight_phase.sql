CASE
    WHEN $1 IS NULL OR isnan($1) THEN 'unknown'
    WHEN $1 > 2 THEN 'climbing'
    WHEN $1 < -2 THEN 'descending'
    ELSE 'cruising'
END
