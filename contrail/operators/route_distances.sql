SELECT Origin, Dest, avg(Distance) AS Distance
FROM flight_history
WHERE Origin IS NOT NULL AND Dest IS NOT NULL
GROUP BY Origin, Dest
