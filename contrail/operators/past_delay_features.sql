WITH arrived AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(FlightDate AS DATE) END AS FlightDate)
  FROM (SELECT DISTINCT * FROM flight_history)
  WHERE DepDelay IS NOT NULL AND ArrDelay IS NOT NULL)
SELECT FlightDate, Carrier, TailNum, FlightNum, Origin, Dest, CRSDepTime, DepDelay, ArrDelay,
       count(*) OVER route, avg(ArrDelay) OVER route, count(*) OVER carrier, avg(ArrDelay) OVER carrier,
       CASE WHEN TailNum IS NULL THEN 0 ELSE count(*) OVER airplane END,
       CASE WHEN TailNum IS NOT NULL THEN avg(ArrDelay) OVER airplane END
FROM arrived
WHERE FlightDate IS NOT NULL
WINDOW route AS (PARTITION BY Origin, Dest ORDER BY FlightDate RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING),
       carrier AS (PARTITION BY Carrier ORDER BY FlightDate RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING),
       airplane AS (PARTITION BY TailNum ORDER BY FlightDate RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
