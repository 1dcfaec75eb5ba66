WITH parsed AS (
  SELECT line_no,
    CASE WHEN json_type(j, '$.ArrDelay') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(j, '$.ArrDelay')::DOUBLE END AS ArrDelay,
    CASE WHEN json_type(j, '$.CRSArrTime') = 'VARCHAR' THEN TRY_CAST(json_extract_string(j, '$.CRSArrTime') AS TIMESTAMPTZ) END AS CRSArrTime,
    CASE WHEN json_type(j, '$.CRSDepTime') = 'VARCHAR' THEN TRY_CAST(json_extract_string(j, '$.CRSDepTime') AS TIMESTAMPTZ) END AS CRSDepTime,
    CASE WHEN json_type(j, '$.Carrier') = 'VARCHAR' THEN json_extract_string(j, '$.Carrier') END AS Carrier,
    CASE WHEN json_type(j, '$.DayOfMonth') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.DayOfMonth')::INTEGER END AS DayOfMonth,
    CASE WHEN json_type(j, '$.DayOfWeek') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.DayOfWeek')::INTEGER END AS DayOfWeek,
    CASE WHEN json_type(j, '$.DayOfYear') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.DayOfYear')::INTEGER END AS DayOfYear,
    CASE WHEN json_type(j, '$.DepDelay') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(j, '$.DepDelay')::DOUBLE END AS DepDelay,
    CASE WHEN json_type(j, '$.Dest') = 'VARCHAR' THEN json_extract_string(j, '$.Dest') END AS Dest,
    CASE WHEN json_type(j, '$.Distance') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(j, '$.Distance')::DOUBLE END AS Distance,
    CASE WHEN json_type(j, '$.FlightDate') = 'VARCHAR'
         THEN (TRY_CAST(json_extract_string(j, '$.FlightDate') AS TIMESTAMPTZ) AT TIME ZONE 'UTC')::DATE END AS FlightDate,
    CASE WHEN json_type(j, '$.FlightNum') = 'VARCHAR' THEN json_extract_string(j, '$.FlightNum') END AS FlightNum,
    CASE WHEN json_type(j, '$.Origin') = 'VARCHAR' THEN json_extract_string(j, '$.Origin') END AS Origin
  FROM (SELECT line_no, value::JSON AS j FROM feature_lines WHERE json_valid(value) AND json_type(value) = 'OBJECT')),
training AS (
  SELECT *, Origin || '-' || Dest AS Route FROM parsed
  WHERE ArrDelay IS NOT NULL AND DepDelay IS NOT NULL AND Distance IS NOT NULL AND DayOfMonth IS NOT NULL
    AND DayOfWeek IS NOT NULL AND DayOfYear IS NOT NULL AND Carrier IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL),
vocab AS (
  SELECT field, value, rows, (row_number() OVER (PARTITION BY field ORDER BY rows DESC, value ASC) - 1)::INTEGER AS index
  FROM (SELECT field, value, count(*) AS rows FROM (
          SELECT 'Carrier' AS field, Carrier AS value FROM training UNION ALL
          SELECT 'Origin', Origin FROM training UNION ALL
          SELECT 'Dest', Dest FROM training UNION ALL
          SELECT 'Route', Route FROM training) WHERE value IS NOT NULL GROUP BY field, value)),
objs AS (
  SELECT line_no, value::JSON AS j FROM distance_lines WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
records AS (
  SELECT line_no,
         coalesce(CASE WHEN json_type(j, '$.origin') = 'VARCHAR' AND json_extract_string(j, '$.origin') <> '' THEN json_extract_string(j, '$.origin') END,
                  CASE WHEN json_type(j, '$.Origin') = 'VARCHAR' AND json_extract_string(j, '$.Origin') <> '' THEN json_extract_string(j, '$.Origin') END,
                  '') AS origin,
         coalesce(CASE WHEN json_type(j, '$.dest') = 'VARCHAR' AND json_extract_string(j, '$.dest') <> '' THEN json_extract_string(j, '$.dest') END,
                  CASE WHEN json_type(j, '$.Dest') = 'VARCHAR' AND json_extract_string(j, '$.Dest') <> '' THEN json_extract_string(j, '$.Dest') END,
                  '') AS dest,
         coalesce(CASE WHEN json_type(j, '$.distance') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(j, '$.distance')::DOUBLE END,
                  CASE WHEN json_type(j, '$.Distance') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(j, '$.Distance')::DOUBLE END,
                  0.0) AS distance
  FROM objs),
loaded AS (SELECT DISTINCT origin, dest FROM records),
asked AS (
  SELECT (timestamp AT TIME ZONE 'UTC')::DATE AS day,
         json_extract_string(j, '$.Origin') AS Origin, json_extract_string(j, '$.Dest') AS Dest
  FROM (SELECT timestamp,
               CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                    THEN decode(value)::JSON END AS j
        FROM request_messages)
  WHERE json_type(j, '$.Origin') = 'VARCHAR' AND json_extract_string(j, '$.Origin') <> ''
    AND json_type(j, '$.Dest') = 'VARCHAR' AND json_extract_string(j, '$.Dest') <> '')
SELECT day, count(*) AS requests,
       count(DISTINCT (Origin, Dest)) AS routes,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.origin = a.Origin AND l.dest = a.Dest)) AS missing_distance,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM vocab v WHERE v.field = 'Route' AND v.value = a.Origin || '-' || a.Dest)) AS unseen_route
FROM asked a
GROUP BY day
