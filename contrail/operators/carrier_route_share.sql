WITH counts AS (
  SELECT Origin, Dest, Carrier, count(*) AS flights FROM flight_history GROUP BY Origin, Dest, Carrier)
SELECT Origin, Dest, Carrier, flights,
       flights / sum(flights) OVER (PARTITION BY Origin, Dest) AS share,
       (rank() OVER (PARTITION BY Origin, Dest ORDER BY flights DESC))::INTEGER AS rank
FROM counts
