WITH checked AS (
  SELECT *, CASE
      WHEN j IS NULL THEN 'not_object'
      WHEN NOT (coalesce(json_type(j, '$.UUID') = 'VARCHAR', false) AND json_extract_string(j, '$.UUID') <> '') THEN 'missing_uuid'
      WHEN NOT (coalesce(json_type(j, '$.DepDelay') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT'), false) AND coalesce(json_type(j, '$.Distance') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT'), false)) THEN 'bad_number'
      WHEN NOT ((coalesce(json_type(j, '$.Carrier') = 'VARCHAR', false) AND json_extract_string(j, '$.Carrier') <> '') AND (coalesce(json_type(j, '$.Origin') = 'VARCHAR', false) AND json_extract_string(j, '$.Origin') <> '') AND (coalesce(json_type(j, '$.Dest') = 'VARCHAR', false) AND json_extract_string(j, '$.Dest') <> '')) THEN 'bad_code'
      WHEN (CASE WHEN regexp_full_match(CASE WHEN json_type(j, '$.FlightDate') = 'VARCHAR' THEN json_extract_string(j, '$.FlightDate') END, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(CASE WHEN json_type(j, '$.FlightDate') = 'VARCHAR' THEN json_extract_string(j, '$.FlightDate') END, '%Y-%m-%d') WHEN regexp_full_match(CASE WHEN json_type(j, '$.FlightDate') = 'VARCHAR' THEN json_extract_string(j, '$.FlightDate') END, '[0-9]{8}') THEN try_strptime(CASE WHEN json_type(j, '$.FlightDate') = 'VARCHAR' THEN json_extract_string(j, '$.FlightDate') END, '%Y%m%d') WHEN regexp_matches(CASE WHEN json_type(j, '$.FlightDate') = 'VARCHAR' THEN json_extract_string(j, '$.FlightDate') END, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T') THEN try_strptime(substr(CASE WHEN json_type(j, '$.FlightDate') = 'VARCHAR' THEN json_extract_string(j, '$.FlightDate') END, 1, 10), '%Y-%m-%d') END) IS NULL THEN 'bad_date' END AS reason
  FROM (SELECT *, CASE WHEN text IS NOT NULL AND json_valid(text) AND json_type(text) = 'OBJECT' THEN text::JSON END AS j
        FROM (SELECT *, decode(value) AS text FROM request_messages))),
events AS (
  SELECT (received_at AT TIME ZONE 'UTC')::DATE AS day, 1 AS forms, CASE WHEN channel = 'realtime' THEN 1 ELSE 0 END AS realtime_forms,
         0 AS messages, 0 AS valid_messages, 0 AS responses, NULL::VARCHAR AS answered, 0 AS waits FROM request_forms
  UNION ALL
  SELECT (timestamp AT TIME ZONE 'UTC')::DATE, 0, 0, 1, CASE WHEN reason IS NULL THEN 1 ELSE 0 END, 0, NULL, 0 FROM checked
  UNION ALL
  SELECT day, 0, 0, 0, 0, 1, uuid, 0 FROM (SELECT (timestamp AT TIME ZONE 'UTC')::DATE AS day,
          CASE WHEN json_type(j, '$.UUID') = 'VARCHAR' AND json_extract_string(j, '$.UUID') <> ''
               THEN json_extract_string(j, '$.UUID') END AS uuid
   FROM (SELECT timestamp, CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                               THEN decode(value)::JSON END AS j FROM response_messages))
  UNION ALL
  SELECT ("at" AT TIME ZONE 'UTC')::DATE, 0, 0, 0, 0, 0, NULL, 1 FROM client_waits)
SELECT day, sum(forms)::BIGINT AS forms, sum(realtime_forms)::BIGINT AS realtime_forms, sum(messages)::BIGINT AS messages,
       sum(valid_messages)::BIGINT AS valid_messages, sum(responses)::BIGINT AS responses,
       count(DISTINCT answered) AS answered_uuids, sum(waits)::BIGINT AS waits
FROM events GROUP BY day
