SELECT Origin, Dest,
       count(*) AS flights,
       avg(DepDelay) AS mean_dep_delay,
       avg(ArrDelay) AS mean_arr_delay,
       (count(*) FILTER (WHERE ArrDelay >= 15))::DOUBLE / nullif(count(ArrDelay), 0) AS late_share,
       max(ArrDelay) AS max_arr_delay
FROM flight_history
GROUP BY Origin, Dest
