WITH objs AS (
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
loaded AS (SELECT origin, dest, arg_max(distance, line_no) AS distance FROM records GROUP BY origin, dest),
flown AS (
  SELECT Origin AS origin, Dest AS dest, avg(Distance) AS distance FROM flight_history
  WHERE Origin IS NOT NULL AND Dest IS NOT NULL GROUP BY Origin, Dest)
SELECT coalesce(l.origin, f.origin) AS origin, coalesce(l.dest, f.dest) AS dest,
       l.distance AS table_distance, f.distance AS history_distance,
       CASE WHEN l.origin IS NULL THEN 'not_loaded'
            WHEN f.origin IS NULL THEN 'not_flown'
            WHEN (l.distance IS NULL) <> (f.distance IS NULL) THEN 'differs'
            WHEN abs(l.distance - f.distance) > 1.0 THEN 'differs'
            ELSE 'ok' END AS status
FROM loaded l FULL JOIN flown f ON l.origin = f.origin AND l.dest = f.dest
