WITH ordered AS (
  SELECT *, epoch_us(received_at) AS us,
         coalesce(epoch_us(received_at) - lag(epoch_us(received_at)) OVER w <= 5000000, false) AS is_repeat
  FROM request_forms
  WINDOW w AS (PARTITION BY channel, Carrier, Origin, Dest, FlightNum, FlightDate, DepDelay
               ORDER BY received_at, form_id)),
linked AS (
  SELECT form_id, us, is_repeat,
         last_value(CASE WHEN NOT is_repeat THEN form_id END IGNORE NULLS) OVER w AS original_form_id,
         last_value(CASE WHEN NOT is_repeat THEN us END IGNORE NULLS) OVER w AS original_us
  FROM ordered
  WINDOW w AS (PARTITION BY channel, Carrier, Origin, Dest, FlightNum, FlightDate, DepDelay
               ORDER BY received_at, form_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT form_id, original_form_id, (us - original_us) / 1000000.0 AS seconds_after
FROM linked
WHERE is_repeat
