WITH objs AS (
  SELECT partition, "offset", timestamp, decode(value)::JSON AS j
  FROM request_messages
  WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'),
timed AS (
  SELECT partition, "offset", timestamp,
         CASE WHEN json_type(j, '$.UUID') = 'VARCHAR' THEN json_extract_string(j, '$.UUID') END AS UUID,
         CASE WHEN json_type(j, '$.Timestamp') = 'VARCHAR'
               AND regexp_full_match(json_extract_string(j, '$.Timestamp'),
                                     '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN try_strptime(json_extract_string(j, '$.Timestamp'), ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) END AS requested_at
  FROM objs)
SELECT partition, "offset", UUID, requested_at, timestamp,
       (epoch_us(timestamp) - epoch_us(requested_at)) / 1000000.0 AS lag_seconds
FROM timed
WHERE requested_at IS NOT NULL AND (epoch_us(timestamp) - epoch_us(requested_at)) / 1000000.0 > 60
