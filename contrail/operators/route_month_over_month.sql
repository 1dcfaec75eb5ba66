WITH monthly AS (
  SELECT Origin, Dest, Year, Month, avg(ArrDelay) AS mean_arr_delay
  FROM flight_history WHERE ArrDelay IS NOT NULL
  GROUP BY Origin, Dest, Year, Month)
SELECT m.Origin, m.Dest, m.Year, m.Month, m.mean_arr_delay,
       p.mean_arr_delay AS prev_mean_arr_delay,
       m.mean_arr_delay - p.mean_arr_delay AS change
FROM monthly m LEFT JOIN monthly p
  ON p.Origin = m.Origin AND p.Dest = m.Dest
 AND p.Year * 12 + p.Month = m.Year * 12 + m.Month - 1
