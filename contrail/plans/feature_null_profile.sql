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
  FROM (SELECT line_no, value::JSON AS j FROM feature_lines WHERE json_valid(value) AND json_type(value) = 'OBJECT'))
SELECT 'ArrDelay' AS "column", count(*) FILTER (WHERE ArrDelay IS NULL) AS nulls FROM parsed HAVING count(*) FILTER (WHERE ArrDelay IS NULL) > 0
UNION ALL
SELECT 'CRSArrTime' AS "column", count(*) FILTER (WHERE CRSArrTime IS NULL) AS nulls FROM parsed HAVING count(*) FILTER (WHERE CRSArrTime IS NULL) > 0
UNION ALL
SELECT 'CRSDepTime' AS "column", count(*) FILTER (WHERE CRSDepTime IS NULL) AS nulls FROM parsed HAVING count(*) FILTER (WHERE CRSDepTime IS NULL) > 0
UNION ALL
SELECT 'Carrier' AS "column", count(*) FILTER (WHERE Carrier IS NULL) AS nulls FROM parsed HAVING count(*) FILTER (WHERE Carrier IS NULL) > 0
UNION ALL
SELECT 'DayOfMonth' AS "column", count(*) FILTER (WHERE DayOfMonth IS NULL) AS nulls FROM parsed HAVING count(*) FILTER (WHERE DayOfMonth IS NULL) > 0
UNION ALL
SELECT 'DayOfWeek' AS "column", count(*) FILTER (WHERE DayOfWeek IS NULL) AS nulls FROM parsed HAVING count(*) FILTER (WHERE DayOfWeek IS NULL) > 0
UNION ALL
SELECT 'DayOfYear' AS "column", count(*) FILTER (WHERE DayOfYear IS NULL) AS nulls FROM parsed HAVING count(*) FILTER (WHERE DayOfYear IS NULL) > 0
UNION ALL
SELECT 'DepDelay' AS "column", count(*) FILTER (WHERE DepDelay IS NULL) AS nulls FROM parsed HAVING count(*) FILTER (WHERE DepDelay IS NULL) > 0
UNION ALL
SELECT 'Dest' AS "column", count(*) FILTER (WHERE Dest IS NULL) AS nulls FROM parsed HAVING count(*) FILTER (WHERE Dest IS NULL) > 0
UNION ALL
SELECT 'Distance' AS "column", count(*) FILTER (WHERE Distance IS NULL) AS nulls FROM parsed HAVING count(*) FILTER (WHERE Distance IS NULL) > 0
UNION ALL
SELECT 'FlightDate' AS "column", count(*) FILTER (WHERE FlightDate IS NULL) AS nulls FROM parsed HAVING count(*) FILTER (WHERE FlightDate IS NULL) > 0
UNION ALL
SELECT 'FlightNum' AS "column", count(*) FILTER (WHERE FlightNum IS NULL) AS nulls FROM parsed HAVING count(*) FILTER (WHERE FlightNum IS NULL) > 0
UNION ALL
SELECT 'Origin' AS "column", count(*) FILTER (WHERE Origin IS NULL) AS nulls FROM parsed HAVING count(*) FILTER (WHERE Origin IS NULL) > 0
