WITH monthly AS (
  SELECT Origin, Dest, Year * 12 + Month - 1 AS m, count(*) AS n, count(*) FILTER (WHERE ArrDelay < 15) AS on_time
  FROM flight_history WHERE ArrDelay IS NOT NULL
  GROUP BY Origin, Dest, Year, Month)
SELECT Origin, Dest, count(*) AS months, sum(n)::BIGINT AS arrived,
       sum(on_time)::DOUBLE / sum(n) AS on_time_share,
       arg_min(on_time::DOUBLE / n, m) AS first_month_share,
       arg_max(on_time::DOUBLE / n, m) AS last_month_share,
       arg_max(on_time::DOUBLE / n, m) - arg_min(on_time::DOUBLE / n, m) AS change
FROM monthly
GROUP BY Origin, Dest
