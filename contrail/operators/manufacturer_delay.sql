SELECT a.Manufacturer, count(*) AS flights, avg(f.ArrDelay) AS mean_arr_delay, avg(f.DepDelay) AS mean_dep_delay
FROM flight_history f JOIN airplanes a ON f.TailNum = a.TailNum
GROUP BY a.Manufacturer
