WITH req AS (
  SELECT json_extract_string(j, '$.UUID') AS UUID, min(timestamp) AS requested_at
  FROM (SELECT timestamp, decode(value)::JSON AS j FROM request_messages
        WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT')
  WHERE json_type(j, '$.UUID') = 'VARCHAR' AND json_extract_string(j, '$.UUID') <> ''
  GROUP BY 1),
resp AS (
  SELECT json_extract_string(j, '$.UUID') AS UUID, timestamp
  FROM (SELECT timestamp, decode(value)::JSON AS j FROM response_messages
        WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT')
  WHERE json_type(j, '$.UUID') = 'VARCHAR'),
latency AS (
  SELECT r.UUID, r.requested_at,
         (SELECT min(s.timestamp) FROM resp s WHERE s.UUID = r.UUID AND s.timestamp >= r.requested_at) AS answered_at
  FROM req r)
SELECT UUID, requested_at, answered_at,
       floor((epoch_us(answered_at) - epoch_us(requested_at)) / 1000)::BIGINT AS latency_ms
FROM latency
