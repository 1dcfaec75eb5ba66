WITH req AS (
  SELECT json_extract_string(j, '$.UUID') AS UUID, timestamp
  FROM (SELECT decode(value)::JSON AS j, timestamp FROM request_messages
        WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT')
  WHERE json_type(j, '$.UUID') = 'VARCHAR' AND json_extract_string(j, '$.UUID') <> ''),
resp AS (
  SELECT DISTINCT json_extract_string(j, '$.UUID') AS UUID
  FROM (SELECT decode(value)::JSON AS j FROM response_messages
        WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT')
  WHERE json_type(j, '$.UUID') = 'VARCHAR')
SELECT UUID, min(timestamp) AS first_requested_at, count(*) AS messages
FROM req WHERE UUID NOT IN (SELECT UUID FROM resp)
GROUP BY UUID
