WITH preds AS (
  SELECT time_bucket(INTERVAL 10 MINUTE, timestamp AT TIME ZONE 'UTC') AS window_start,
         json_extract(j, '$.Prediction')::DOUBLE AS Prediction
  FROM (SELECT timestamp, decode(value)::JSON AS j FROM response_messages
        WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT')
  WHERE json_type(j, '$.Prediction') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')),
counts AS (SELECT window_start, Prediction, count(*) AS responses FROM preds GROUP BY ALL)
SELECT window_start, Prediction, responses,
       responses / sum(responses) OVER (PARTITION BY window_start) AS share
FROM counts
