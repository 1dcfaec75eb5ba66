WITH monthly AS (
  SELECT Carrier, Year, Month, count(ArrDelay) AS arrived,
         (count(*) FILTER (WHERE ArrDelay < 15))::DOUBLE / nullif(count(ArrDelay), 0) AS on_time_share
  FROM flight_history GROUP BY Carrier, Year, Month)
SELECT Year, Month, Carrier, on_time_share,
       (rank() OVER (PARTITION BY Year, Month ORDER BY on_time_share DESC))::INTEGER AS rank
FROM monthly
WHERE arrived >= 1
