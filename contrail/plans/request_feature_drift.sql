WITH train AS (
  SELECT json_extract(value::JSON, '$.DepDelay')::DOUBLE AS d
  FROM feature_lines
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_type(value::JSON, '$.DepDelay') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')),
asked AS (
  SELECT json_extract(j, '$.DepDelay')::DOUBLE AS d
  FROM (SELECT decode(value)::JSON AS j FROM request_messages
        WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT')
  WHERE json_type(j, '$.DepDelay') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')),
classes(class) AS (VALUES (0), (1), (2), (3)),
tc AS (SELECT CASE WHEN d < -15 THEN 0 WHEN d < 0 THEN 1 WHEN d < 30 THEN 2 ELSE 3 END AS class FROM train),
rc AS (SELECT CASE WHEN d < -15 THEN 0 WHEN d < 0 THEN 1 WHEN d < 30 THEN 2 ELSE 3 END AS class FROM asked),
shares AS (
  SELECT c.class::INTEGER AS class,
         coalesce((SELECT count(*) FROM tc WHERE tc.class = c.class)::DOUBLE / nullif((SELECT count(*) FROM tc), 0), 0.0) AS train_share,
         coalesce((SELECT count(*) FROM rc WHERE rc.class = c.class)::DOUBLE / nullif((SELECT count(*) FROM rc), 0), 0.0) AS request_share
  FROM classes c)
SELECT class, train_share, request_share, request_share - train_share AS difference FROM shares
