SELECT CASE WHEN Distance < 0 THEN '<0'
            WHEN Distance < 250 THEN '0-250'
            WHEN Distance < 500 THEN '250-500'
            WHEN Distance < 1000 THEN '500-1000'
            WHEN Distance < 2000 THEN '1000-2000'
            ELSE '2000+' END AS band,
       count(*) AS flights,
       avg(ArrDelay) AS mean_arr_delay,
       (count(*) FILTER (WHERE ArrDelay < 15))::DOUBLE / nullif(count(ArrDelay), 0) AS on_time_share
FROM flight_history
WHERE Distance IS NOT NULL
GROUP BY 1
