SELECT TailNum,
       list(struct_pack(Carrier := Carrier, FlightDate := FlightDate, FlightNum := FlightNum,
                        Origin := Origin, Dest := Dest)
            ORDER BY FlightDate ASC NULLS FIRST, Carrier ASC NULLS FIRST, FlightNum ASC NULLS FIRST,
                     Origin ASC NULLS FIRST, Dest ASC NULLS FIRST) AS Flights
FROM flight_history
WHERE TailNum IS NOT NULL
GROUP BY TailNum
