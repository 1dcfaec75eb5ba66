SELECT Carrier, Year, Month,
       count(*) AS flights,
       count(*) FILTER (WHERE DepDelay IS NULL) AS cancelled,
       count(ArrDelay) AS arrived,
       count(*) FILTER (WHERE ArrDelay < 15) AS on_time,
       CASE WHEN count(ArrDelay) > 0
            THEN (count(*) FILTER (WHERE ArrDelay < 15))::DOUBLE / count(ArrDelay) END AS on_time_share,
       avg(ArrDelay) AS mean_arr_delay
FROM flight_history
GROUP BY Carrier, Year, Month
