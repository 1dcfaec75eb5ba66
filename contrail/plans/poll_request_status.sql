WITH polls AS (SELECT wait_id, UUID, "at" FROM client_waits WHERE mode = 'poll'),
answers AS (
  SELECT json_extract_string(j, '$.UUID') AS UUID, timestamp, partition, "offset",
         CASE WHEN json_type(j, '$.Prediction') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
              THEN json_extract(j, '$.Prediction')::DOUBLE END AS Prediction
  FROM (SELECT decode(value)::JSON AS j, timestamp, partition, "offset" FROM response_messages
        WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT')
  WHERE json_type(j, '$.UUID') = 'VARCHAR'),
best AS (
  SELECT p.wait_id, arg_max(a.Prediction, (a.timestamp, a.partition, a."offset")) AS prediction, count(a.UUID) AS n
  FROM polls p LEFT JOIN answers a ON a.UUID = p.UUID AND a.timestamp <= p."at"
  GROUP BY p.wait_id)
SELECT p.wait_id, p.UUID, p."at",
       CASE WHEN b.n > 0 THEN 'OK' ELSE 'WAIT' END AS status,
       CASE WHEN b.n > 0 THEN b.prediction END AS prediction,
       CASE WHEN b.n > 0 THEN CASE b.prediction WHEN 0 THEN 'Early (15+ Minutes Early)'
                                                  WHEN 1 THEN 'Slightly Early (0-15 Minute Early)'
                                                  WHEN 2 THEN 'Slightly Late (0-30 Minute Delay)'
                                                  WHEN 3 THEN 'Very Late (30+ Minutes Late)'
                                                  ELSE 'Unknown' END END AS label
FROM polls p JOIN best b USING (wait_id)
