SELECT poll_time, region, count(*)::INT AS flight_count
FROM (SELECT poll_time, {region(latitude, longitude)} AS region FROM kept_states WHERE NOT on_ground)
WHERE region IS NOT NULL
GROUP BY poll_time, region
