WITH answers AS (
  SELECT decode(value) AS v, timestamp, partition, "offset" FROM response_messages
  WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'),
served AS (
  SELECT json_extract_string(v, '$.UUID') AS uuid, v FROM answers
  WHERE json_type(v, '$.UUID') = 'VARCHAR' AND json_extract_string(v, '$.UUID') <> ''
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY timestamp DESC, partition DESC, "offset" DESC) = 1),
asked AS (
  SELECT json_extract_string(v, '$.UUID') AS uuid,
         CASE WHEN json_type(v, '$.FlightNum') = 'VARCHAR' THEN json_extract_string(v, '$.FlightNum') END AS FlightNum
  FROM (SELECT decode(value) AS v, timestamp, partition, "offset" FROM request_messages
        WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT')
  WHERE json_type(v, '$.UUID') = 'VARCHAR'
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY timestamp DESC, partition DESC, "offset" DESC) = 1),
flown AS (
  SELECT * FROM flown_flights
  QUALIFY row_number() OVER (PARTITION BY Carrier, FlightNum, FlightDate, Origin, Dest ORDER BY record_id DESC) = 1),
compared AS (
  SELECT f.Origin, f.Dest, substr(f.FlightDate, 1, 7) AS month,
         json_extract(s.v, '$.Prediction')::DOUBLE
           = CASE WHEN ArrDelay < -15 THEN 0 WHEN ArrDelay < 0 THEN 1 WHEN ArrDelay < 30 THEN 2 ELSE 3 END AS hit
  FROM served s JOIN asked a USING (uuid)
  JOIN flown f ON f.FlightNum = a.FlightNum AND f.Carrier = json_extract_string(s.v, '$.Carrier')
    AND f.FlightDate = json_extract_string(s.v, '$.FlightDate')
    AND f.Origin = json_extract_string(s.v, '$.Origin') AND f.Dest = json_extract_string(s.v, '$.Dest')
  WHERE ArrDelay IS NOT NULL AND json_type(s.v, '$.Prediction') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT'))
SELECT Origin, Dest, month, count(*), count(*) FILTER (WHERE hit), (count(*) FILTER (WHERE hit))::DOUBLE / count(*)
FROM compared GROUP BY ALL
