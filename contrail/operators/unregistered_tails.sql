SELECT TailNum, count(*) AS flights,
       min(strptime(FlightDate, '%Y-%m-%d')::DATE) AS first_date,
       max(strptime(FlightDate, '%Y-%m-%d')::DATE) AS last_date,
       list_sort(list(DISTINCT Carrier) FILTER (WHERE Carrier IS NOT NULL)) AS carriers
FROM flight_history f
WHERE TailNum IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM airplanes a WHERE a.TailNum = f.TailNum)
GROUP BY TailNum
