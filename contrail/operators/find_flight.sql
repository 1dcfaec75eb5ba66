SELECT DISTINCT Year, Month, DayofMonth, DayOfWeek, FlightDate, Carrier, TailNum, FlightNum, Origin, Dest, Distance, AirTime, DepDelay, ArrDelay, CRSDepTime, CRSArrTime, DepTime, ArrTime, WeatherDelay
FROM flight_history
WHERE Carrier = '{carrier}' AND FlightDate = '{flight_date}' AND FlightNum = '{flight_num}'
