SELECT TailNum,
       count(*) AS flights,
       count(DISTINCT FlightDate) AS days_flown,
       coalesce(sum(AirTime), 0.0) AS air_minutes,
       min(strptime(FlightDate, '%Y-%m-%d')::DATE) AS first_date,
       max(strptime(FlightDate, '%Y-%m-%d')::DATE) AS last_date,
       count(DISTINCT Carrier) AS carriers
FROM flight_history
WHERE TailNum IS NOT NULL
GROUP BY TailNum
