SELECT Year, Month, count(*) AS total_flights
FROM flight_history
GROUP BY Year, Month
ORDER BY Year, Month
