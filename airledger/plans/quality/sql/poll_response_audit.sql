SELECT response_id,
       CASE
           WHEN http_status >= 400 THEN 'failed'
           WHEN response.poll_time IS NULL THEN 'unreadable'
           WHEN count(vector_no) = 0 THEN 'empty'
           ELSE 'ok'
       END AS outcome,
       response.poll_time,
       count(vector_no) AS vectors,
       count(vector_no) FILTER (element_count < 17) AS short_vectors,
       count(vector_no) FILTER (element_count > 17) AS long_vectors,
       count(vector_no) FILTER (coalesce(icao24, '') = '') AS keyless_vectors
FROM opened_responses response LEFT JOIN response_vectors USING (response_id)
GROUP BY response_id, http_status, response.poll_time
