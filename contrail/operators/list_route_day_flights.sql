SELECT row_number() OVER (
         ORDER BY TRY_CAST(DepTime AS INTEGER) NULLS FIRST, TRY_CAST(ArrTime AS INTEGER) NULLS FIRST,
                  Year NULLS FIRST, Month NULLS FIRST, DayofMonth NULLS FIRST, DayOfWeek NULLS FIRST,
                  FlightDate NULLS FIRST, Carrier NULLS FIRST, TailNum NULLS FIRST, FlightNum NULLS FIRST,
                  Origin NULLS FIRST, Dest NULLS FIRST, Distance NULLS FIRST, AirTime NULLS FIRST,
                  DepDelay NULLS FIRST, ArrDelay NULLS FIRST, CRSDepTime NULLS FIRST, CRSArrTime NULLS FIRST,
                  DepTime NULLS FIRST, ArrTime NULLS FIRST, WeatherDelay NULLS FIRST) AS position,
       Year, Month, DayofMonth, DayOfWeek, FlightDate, Carrier, TailNum, FlightNum, Origin, Dest, Distance, AirTime, DepDelay, ArrDelay, CRSDepTime, CRSArrTime, DepTime, ArrTime, WeatherDelay
FROM flight_history
WHERE Origin = '{origin}' AND Dest = '{dest}' AND FlightDate = '{flight_date}'
