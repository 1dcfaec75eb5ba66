SELECT (timestamp AT TIME ZONE 'UTC')::DATE AS day, partition, "offset", timestamp,
       CASE WHEN value IS NOT NULL THEN decode(value) END AS value
FROM request_messages
