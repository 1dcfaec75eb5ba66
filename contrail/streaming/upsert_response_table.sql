WITH objs AS (
  SELECT timestamp, partition, "offset", decode(value)::JSON AS j FROM response_messages
  WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'),
typed AS (
  SELECT json_extract_string(j, '$.UUID') AS uuid, timestamp AS bt, partition, "offset",
    CASE WHEN json_type(j, '$.Origin') = 'VARCHAR' THEN json_extract_string(j, '$.Origin') END AS origin,
    CASE WHEN json_type(j, '$.DayOfWeek') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.DayOfWeek')::INTEGER END AS dayofweek,
    CASE WHEN json_type(j, '$.DayOfMonth') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.DayOfMonth')::INTEGER END AS dayofmonth,
    CASE WHEN json_type(j, '$.DayOfYear') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.DayOfYear')::INTEGER END AS dayofyear,
    CASE WHEN json_type(j, '$.Dest') = 'VARCHAR' THEN json_extract_string(j, '$.Dest') END AS dest,
    CASE WHEN json_type(j, '$.DepDelay') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN json_extract(j, '$.DepDelay')::DOUBLE END AS depdelay,
    CASE WHEN json_type(j, '$.Timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.Timestamp') END AS timestamp,
    CASE WHEN json_type(j, '$.FlightDate') = 'VARCHAR' THEN json_extract_string(j, '$.FlightDate') END AS flightdate,
    CASE WHEN json_type(j, '$.Carrier') = 'VARCHAR' THEN json_extract_string(j, '$.Carrier') END AS carrier,
    CASE WHEN json_type(j, '$.Distance') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN json_extract(j, '$.Distance')::DOUBLE END AS distance,
    CASE WHEN json_type(j, '$.Route') = 'VARCHAR' THEN json_extract_string(j, '$.Route') END AS route,
    CASE WHEN json_type(j, '$.Prediction') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN json_extract(j, '$.Prediction')::DOUBLE END AS prediction
  FROM objs
  WHERE json_type(j, '$.UUID') = 'VARCHAR' AND json_extract_string(j, '$.UUID') <> ''),
ranked AS (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY bt DESC, partition DESC, "offset" DESC) AS r FROM typed)
SELECT uuid, origin, dayofweek, dayofmonth, dayofyear, dest, depdelay, timestamp, flightdate, carrier, distance, route, prediction
FROM ranked WHERE r = 1
