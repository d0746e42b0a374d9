SELECT region, count(*)::INT AS flight_count
FROM (SELECT {region(latitude, longitude)} AS region FROM newest_states WHERE NOT on_ground)
WHERE region IS NOT NULL
GROUP BY region
