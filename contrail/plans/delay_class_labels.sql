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
SELECT line_no, ArrDelay,
       CASE WHEN ArrDelay < -15 THEN 0.0 WHEN ArrDelay < 0 THEN 1.0 WHEN ArrDelay < 30 THEN 2.0
            WHEN ArrDelay IS NOT NULL THEN 3.0 END AS ArrDelayBucket
FROM parsed
