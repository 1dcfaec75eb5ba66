WITH out_ AS (
  SELECT Origin AS airport, count(*) AS flights_out, count(DISTINCT Dest) AS routes_out
  FROM flight_history WHERE Origin IS NOT NULL GROUP BY Origin),
in_ AS (
  SELECT Dest AS airport, count(*) AS flights_in, count(DISTINCT Origin) AS routes_in
  FROM flight_history WHERE Dest IS NOT NULL GROUP BY Dest)
SELECT coalesce(o.airport, i.airport) AS airport,
       coalesce(flights_out, 0) AS flights_out, coalesce(flights_in, 0) AS flights_in,
       coalesce(routes_out, 0) AS routes_out, coalesce(routes_in, 0) AS routes_in
FROM out_ o FULL JOIN in_ i ON o.airport = i.airport
