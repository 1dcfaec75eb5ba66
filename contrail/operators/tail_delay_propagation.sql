WITH clocks AS (
  SELECT *,
         CASE WHEN NOT regexp_full_match(CRSDepTime, '[0-9]{3,4}') THEN NULL
              WHEN substr(lpad(CRSDepTime, 4, '0'), 1, 2)::INTEGER = 24 THEN 1439
              WHEN substr(lpad(CRSDepTime, 4, '0'), 1, 2)::INTEGER <= 23
               AND substr(lpad(CRSDepTime, 4, '0'), 3, 2)::INTEGER <= 59
              THEN substr(lpad(CRSDepTime, 4, '0'), 1, 2)::INTEGER * 60
                   + substr(lpad(CRSDepTime, 4, '0'), 3, 2)::INTEGER END AS dep_min,
         CASE WHEN NOT regexp_full_match(CRSArrTime, '[0-9]{3,4}') THEN NULL
              WHEN substr(lpad(CRSArrTime, 4, '0'), 1, 2)::INTEGER = 24 THEN 1439
              WHEN substr(lpad(CRSArrTime, 4, '0'), 1, 2)::INTEGER <= 23
               AND substr(lpad(CRSArrTime, 4, '0'), 3, 2)::INTEGER <= 59
              THEN substr(lpad(CRSArrTime, 4, '0'), 1, 2)::INTEGER * 60
                   + substr(lpad(CRSArrTime, 4, '0'), 3, 2)::INTEGER END AS arr_min
  FROM (SELECT DISTINCT * FROM flight_history)
  WHERE TailNum IS NOT NULL),
legs AS (SELECT * FROM clocks WHERE dep_min IS NOT NULL)
, ranked AS (
  SELECT Carrier, DepDelay, lag(ArrDelay) OVER w AS prev_arr_delay,
         dep_min - lag(arr_min) OVER w AS turnaround_minutes
  FROM legs
  WINDOW w AS (PARTITION BY TailNum, FlightDate
             ORDER BY dep_min NULLS FIRST, Origin NULLS FIRST, Dest NULLS FIRST, FlightNum NULLS FIRST,
                      Carrier NULLS FIRST, Year NULLS FIRST, Month NULLS FIRST, DayofMonth NULLS FIRST,
                      DayOfWeek NULLS FIRST, Distance NULLS FIRST, AirTime NULLS FIRST, DepDelay NULLS FIRST,
                      ArrDelay NULLS FIRST, CRSDepTime NULLS FIRST, CRSArrTime NULLS FIRST, DepTime NULLS FIRST,
                      ArrTime NULLS FIRST, WeatherDelay NULLS FIRST))
SELECT Carrier,
       count(*) AS legs,
       count(*) FILTER (WHERE prev_arr_delay >= 15) AS late_inbound,
       count(*) FILTER (WHERE prev_arr_delay >= 15 AND DepDelay >= 15) AS propagated,
       avg(DepDelay) FILTER (WHERE prev_arr_delay >= 15) AS mean_dep_delay_after_late,
       avg(DepDelay) FILTER (WHERE prev_arr_delay < 15) AS mean_dep_delay_after_on_time,
       avg(turnaround_minutes) AS mean_turnaround_minutes,
       (count(*) FILTER (WHERE prev_arr_delay >= 15 AND DepDelay >= 15))::DOUBLE
         / nullif(count(*) FILTER (WHERE prev_arr_delay >= 15), 0) AS propagation_share
FROM ranked
WHERE prev_arr_delay IS NOT NULL AND DepDelay IS NOT NULL
GROUP BY Carrier
