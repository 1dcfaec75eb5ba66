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
  FROM objs)
SELECT origin, dest, arg_max(distance, line_no) AS distance
FROM records
GROUP BY origin, dest
