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
sizes AS (SELECT field, count(*)::DOUBLE AS size FROM vocab GROUP BY field),
q AS (SELECT _id, Carrier, Origin, Dest, Origin || '-' || Dest AS Route, DepDelay, Distance, CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(FlightDate, '%Y-%m-%d')::DATE WHEN regexp_full_match(FlightDate, '[0-9]{8}') THEN try_strptime(FlightDate, '%Y%m%d')::DATE WHEN regexp_matches(FlightDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T') THEN try_strptime(substr(FlightDate, 1, 10), '%Y-%m-%d')::DATE END AS d
      FROM queued_requests),
idx AS (
  SELECT q.*,
         coalesce((SELECT index FROM vocab WHERE field = 'Carrier' AND value = q.Carrier)::DOUBLE, (SELECT size FROM sizes WHERE field = 'Carrier')) AS ci,
         coalesce((SELECT index FROM vocab WHERE field = 'Origin' AND value = q.Origin)::DOUBLE, (SELECT size FROM sizes WHERE field = 'Origin')) AS oi,
         coalesce((SELECT index FROM vocab WHERE field = 'Dest' AND value = q.Dest)::DOUBLE, (SELECT size FROM sizes WHERE field = 'Dest')) AS di,
         coalesce((SELECT index FROM vocab WHERE field = 'Route' AND value = q.Route)::DOUBLE, (SELECT size FROM sizes WHERE field = 'Route')) AS ri
  FROM q)
SELECT _id,
       CASE WHEN DepDelay IS NOT NULL AND Distance IS NOT NULL AND d IS NOT NULL
            THEN [DepDelay, Distance, day(d)::DOUBLE, isodow(d)::DOUBLE, dayofyear(d)::DOUBLE, ci, oi, di, ri] END AS features
FROM idx
