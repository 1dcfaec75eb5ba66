WITH sessions AS (
  SELECT UUID, session_id, min("at") AS joined_at FROM client_waits
  WHERE mode = 'socket' AND UUID IS NOT NULL GROUP BY UUID, session_id),
answers AS (
  SELECT json_extract_string(j, '$.UUID') AS UUID, partition, "offset", timestamp,
         CASE WHEN json_type(j, '$.Prediction') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
              THEN json_extract(j, '$.Prediction')::DOUBLE END AS Prediction
  FROM (SELECT partition, "offset", timestamp, decode(value)::JSON AS j FROM response_messages
        WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT')
  WHERE json_type(j, '$.UUID') = 'VARCHAR' AND json_extract_string(j, '$.UUID') <> '')
SELECT s.session_id, a.UUID, a.partition, a."offset", a.timestamp AS delivered_at, a.Prediction
FROM answers a JOIN sessions s ON s.UUID = a.UUID AND s.joined_at <= a.timestamp
