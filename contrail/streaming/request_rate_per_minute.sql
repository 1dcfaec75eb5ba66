WITH checked AS (
  SELECT *, CASE
      WHEN j IS NULL THEN 'not_object'
      WHEN NOT (coalesce(json_type(j, '$.UUID') = 'VARCHAR', false) AND json_extract_string(j, '$.UUID') <> '') THEN 'missing_uuid'
      WHEN NOT (coalesce(json_type(j, '$.DepDelay') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT'), false) AND coalesce(json_type(j, '$.Distance') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT'), false)) THEN 'bad_number'
      WHEN NOT ((coalesce(json_type(j, '$.Carrier') = 'VARCHAR', false) AND json_extract_string(j, '$.Carrier') <> '') AND (coalesce(json_type(j, '$.Origin') = 'VARCHAR', false) AND json_extract_string(j, '$.Origin') <> '') AND (coalesce(json_type(j, '$.Dest') = 'VARCHAR', false) AND json_extract_string(j, '$.Dest') <> '')) THEN 'bad_code'
      WHEN (CASE WHEN regexp_full_match(CASE WHEN json_type(j, '$.FlightDate') = 'VARCHAR' THEN json_extract_string(j, '$.FlightDate') END, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(CASE WHEN json_type(j, '$.FlightDate') = 'VARCHAR' THEN json_extract_string(j, '$.FlightDate') END, '%Y-%m-%d') WHEN regexp_full_match(CASE WHEN json_type(j, '$.FlightDate') = 'VARCHAR' THEN json_extract_string(j, '$.FlightDate') END, '[0-9]{8}') THEN try_strptime(CASE WHEN json_type(j, '$.FlightDate') = 'VARCHAR' THEN json_extract_string(j, '$.FlightDate') END, '%Y%m%d') WHEN regexp_matches(CASE WHEN json_type(j, '$.FlightDate') = 'VARCHAR' THEN json_extract_string(j, '$.FlightDate') END, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T') THEN try_strptime(substr(CASE WHEN json_type(j, '$.FlightDate') = 'VARCHAR' THEN json_extract_string(j, '$.FlightDate') END, 1, 10), '%Y-%m-%d') END) IS NULL THEN 'bad_date' END AS reason
  FROM (SELECT *, CASE WHEN text IS NOT NULL AND json_valid(text) AND json_type(text) = 'OBJECT' THEN text::JSON END AS j
        FROM (SELECT *, decode(value) AS text FROM request_messages)))
SELECT time_bucket(INTERVAL 1 MINUTE, timestamp AT TIME ZONE 'UTC') AS window_start,
       time_bucket(INTERVAL 1 MINUTE, timestamp AT TIME ZONE 'UTC') + INTERVAL 1 MINUTE AS window_end,
       count(*) AS messages, count(*) FILTER (WHERE reason IS NULL) AS valid
FROM checked GROUP BY 1, 2
