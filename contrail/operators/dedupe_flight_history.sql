SELECT Year, Month, DayofMonth, DayOfWeek, FlightDate, Carrier, TailNum, FlightNum, Origin, Dest,
       Distance, AirTime, DepDelay, ArrDelay, CRSDepTime, CRSArrTime, DepTime, ArrTime, WeatherDelay,
       count(*) AS copies
FROM flight_history
GROUP BY ALL
