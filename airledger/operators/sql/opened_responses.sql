-- Every response with its poll time and its list of vectors, as far as they can be read.
WITH documents AS (
    SELECT response_id, http_status,
           CASE WHEN http_status < 400 AND try(json_type(body)) = 'OBJECT' THEN body END AS doc
    FROM poll_responses
)
SELECT response_id, http_status,
       {json_as_integer(doc -> 'time', BIGINT)} AS poll_time,
       json_extract(doc, '$.states[*]') AS states
FROM documents
