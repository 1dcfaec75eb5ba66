WITH asked AS (
  SELECT (timestamp AT TIME ZONE 'UTC')::DATE AS day,
         json_extract_string(j, '$.Origin') || '-' || json_extract_string(j, '$.Dest') AS route,
         json_extract_string(j, '$.UUID') AS UUID
  FROM (SELECT decode(value)::JSON AS j, timestamp FROM request_messages
        WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT')
  WHERE json_type(j, '$.UUID') = 'VARCHAR' AND json_extract_string(j, '$.UUID') <> ''
    AND json_type(j, '$.Origin') = 'VARCHAR' AND json_extract_string(j, '$.Origin') <> ''
    AND json_type(j, '$.Dest') = 'VARCHAR' AND json_extract_string(j, '$.Dest') <> ''),
counts AS (SELECT day, route, count(DISTINCT UUID) AS requests FROM asked GROUP BY day, route),
ranked AS (SELECT *, (row_number() OVER (PARTITION BY day ORDER BY requests DESC, route ASC))::INTEGER AS rank FROM counts)
SELECT day, rank, route, requests FROM ranked WHERE rank <= 10
