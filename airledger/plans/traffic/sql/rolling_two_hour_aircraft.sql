SELECT poll.poll_time, count(DISTINCT seen.poll_time) AS polls, count(DISTINCT icao24) AS aircraft,
       count(DISTINCT icao24) FILTER (NOT on_ground) AS airborne_aircraft
FROM (SELECT DISTINCT poll_time FROM bronze_states) poll
JOIN bronze_states seen ON seen.poll_time BETWEEN poll.poll_time - 7200 AND poll.poll_time
GROUP BY poll.poll_time
