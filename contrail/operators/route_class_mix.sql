SELECT Origin, Dest,
       count(*) FILTER (WHERE ArrDelay < -15) AS class0,
       count(*) FILTER (WHERE ArrDelay >= -15 AND ArrDelay < 0) AS class1,
       count(*) FILTER (WHERE ArrDelay >= 0 AND ArrDelay < 30) AS class2,
       count(*) FILTER (WHERE ArrDelay >= 30) AS class3,
       count(*) AS flights
FROM flight_history
WHERE ArrDelay IS NOT NULL
GROUP BY Origin, Dest
