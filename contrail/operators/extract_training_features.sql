WITH kept AS (
  SELECT *, strptime(FlightDate, '%Y-%m-%d')::DATE AS d,
         CASE WHEN NOT regexp_full_match(CRSDepTime, '[0-9]{3,4}') THEN NULL
              WHEN substr(lpad(CRSDepTime, 4, '0'), 1, 2)::INTEGER = 24 THEN 1439
              WHEN substr(lpad(CRSDepTime, 4, '0'), 1, 2)::INTEGER <= 23 AND substr(lpad(CRSDepTime, 4, '0'), 3, 2)::INTEGER <= 59
              THEN substr(lpad(CRSDepTime, 4, '0'), 1, 2)::INTEGER * 60 + substr(lpad(CRSDepTime, 4, '0'), 3, 2)::INTEGER END AS dep_min,
         CASE WHEN NOT regexp_full_match(CRSArrTime, '[0-9]{3,4}') THEN NULL
              WHEN substr(lpad(CRSArrTime, 4, '0'), 1, 2)::INTEGER = 24 THEN 1439
              WHEN substr(lpad(CRSArrTime, 4, '0'), 1, 2)::INTEGER <= 23 AND substr(lpad(CRSArrTime, 4, '0'), 3, 2)::INTEGER <= 59
              THEN substr(lpad(CRSArrTime, 4, '0'), 1, 2)::INTEGER * 60 + substr(lpad(CRSArrTime, 4, '0'), 3, 2)::INTEGER END AS arr_min
  FROM flight_history
  WHERE DepDelay IS NOT NULL AND ArrDelay IS NOT NULL),
timed AS (
  SELECT *, d::TIMESTAMP + dep_min * INTERVAL 1 MINUTE AS dep, d::TIMESTAMP + arr_min * INTERVAL 1 MINUTE AS arr FROM kept)
SELECT FlightNum, d AS FlightDate, isodow(d)::INTEGER AS DayOfWeek, day(d)::INTEGER AS DayOfMonth,
       dayofyear(d)::INTEGER AS DayOfYear, Carrier, Origin, Dest, Distance, DepDelay, ArrDelay,
       dep AS CRSDepTime, CASE WHEN arr < dep THEN arr + INTERVAL 1 DAY ELSE arr END AS CRSArrTime
FROM timed
