WITH RECURSIVE edges AS (
  SELECT DISTINCT Origin AS src, Dest AS dst FROM flight_history WHERE Origin IS NOT NULL AND Dest IS NOT NULL),
bfs(airport, hops) AS (
  SELECT DISTINCT src, 0 FROM edges WHERE src = '{source}'
  UNION
  SELECT e.dst, b.hops + 1 FROM bfs b JOIN edges e ON e.src = b.airport WHERE b.hops < 64)
SELECT airport, min(hops)::INTEGER AS hops FROM bfs WHERE airport <> '{source}' GROUP BY airport
