-- Every topic record with its state fields; `members` maps each name to its last JSON value.
WITH texts AS MATERIALIZED (
    SELECT *, try(decode(msg_value)) AS body FROM state_messages
), documents AS MATERIALIZED (
    SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS doc FROM texts
), last_values AS (
    SELECT msg_partition, msg_offset, member.key AS name, arg_max(member.value, member.id) AS content
    FROM documents, json_each(doc) AS member
    GROUP BY ALL
), objects AS (
    SELECT msg_partition, msg_offset, map(list(name), list(content)) AS members
    FROM last_values
    GROUP BY ALL
)
SELECT msg_partition, msg_offset, msg_key, msg_value, msg_time, members,
       doc IS NOT NULL AS is_object,
       {vector_fields(members)},
       {json_as_integer(members['poll_time'], BIGINT)} AS poll_time
FROM documents LEFT JOIN objects USING (msg_partition, msg_offset)
