WITH RECURSIVE clock AS (SELECT timestamp AS t FROM request_messages UNION ALL SELECT timestamp FROM response_messages),
objs AS (
  SELECT timestamp AS t, false AS answer, decode(value) AS v FROM request_messages
  UNION ALL SELECT timestamp, true, decode(value) FROM response_messages),
ids AS (
  SELECT DISTINCT json_extract_string(v, '$.UUID') AS UUID, t, answer FROM objs
  WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'
    AND json_type(v, '$.UUID') = 'VARCHAR' AND json_extract_string(v, '$.UUID') <> ''),
events AS (SELECT *, row_number() OVER (PARTITION BY UUID ORDER BY t, answer) AS n FROM ids),
-- "missed" is the opening of a wait that the event found overdue.
walk AS (
  SELECT UUID, n, CASE WHEN NOT answer THEN t END AS opened, NULL::TIMESTAMPTZ AS missed FROM events WHERE n = 1
  UNION ALL
  SELECT e.UUID, e.n,
         CASE WHEN e.answer THEN NULL
              WHEN w.opened IS NULL OR e.t > w.opened + INTERVAL 60 SECOND THEN e.t ELSE w.opened END,
         CASE WHEN e.t > w.opened + INTERVAL 60 SECOND THEN w.opened END
  FROM walk w JOIN events e ON e.UUID = w.UUID AND e.n = w.n + 1),
overdue AS (
  SELECT UUID, missed AS requested_at FROM walk WHERE missed IS NOT NULL
  UNION ALL
  SELECT UUID, arg_max(opened, n) FILTER (WHERE true) FROM (SELECT *, max(n) OVER (PARTITION BY UUID) AS last FROM walk)
  WHERE n = last AND opened IS NOT NULL GROUP BY UUID),
next_message AS (
  SELECT o.UUID, o.requested_at, c.t
  FROM (SELECT *, requested_at + INTERVAL 60 SECOND + INTERVAL 1 MICROSECOND AS due FROM overdue) o
  ASOF JOIN (SELECT DISTINCT t FROM clock) c ON o.due <= c.t)
SELECT UUID, requested_at, t::DATE AS batch_day FROM next_message
