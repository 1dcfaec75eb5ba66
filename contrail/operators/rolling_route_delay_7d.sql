WITH days AS (
  SELECT DISTINCT Origin, Dest, strptime(FlightDate, '%Y-%m-%d')::DATE AS FlightDate
  FROM flight_history WHERE ArrDelay IS NOT NULL),
rows_ AS (
  SELECT Origin, Dest, strptime(FlightDate, '%Y-%m-%d')::DATE AS d, ArrDelay
  FROM flight_history WHERE ArrDelay IS NOT NULL)
SELECT days.Origin, days.Dest, days.FlightDate,
       count(*) AS window_flights,
       avg(r.ArrDelay) AS mean_arr_delay
FROM days JOIN rows_ r
  ON r.Origin = days.Origin AND r.Dest = days.Dest
 AND r.d BETWEEN days.FlightDate - INTERVAL 6 DAY AND days.FlightDate
GROUP BY days.Origin, days.Dest, days.FlightDate
