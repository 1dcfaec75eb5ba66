WITH first AS (
  SELECT partition, "offset", timestamp, decode(value) AS text
  FROM request_messages
  ORDER BY timestamp, partition, "offset"
  LIMIT 20)
SELECT (row_number() OVER (ORDER BY timestamp, partition, "offset"))::INTEGER AS position,
       partition, "offset", timestamp, text,
       coalesce(json_valid(text), false) AS is_json,
       coalesce(contains(text, '{target}'), false) AS matches
FROM first
