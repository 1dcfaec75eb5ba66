WITH flights AS (SELECT DISTINCT * FROM ({features})),
numbered AS (SELECT row_number() OVER () AS id, * FROM flights),
onward AS (
  SELECT a.id, a.Origin, a.Dest AS Via, b.Dest, a.CRSArrTime, a.ArrDelay, b.CRSDepTime, b.DepDelay,
         row_number() OVER (PARTITION BY a.id, b.Dest ORDER BY b.CRSDepTime, b.DepDelay DESC) AS choice
  FROM numbered a JOIN flights b ON a.Carrier = b.Carrier AND a.Dest = b.Origin AND b.Dest <> a.Origin
   AND b.CRSDepTime BETWEEN a.CRSArrTime + INTERVAL 30 MINUTE AND a.CRSArrTime + INTERVAL 240 MINUTE)
SELECT Origin, Via, Dest, count(*) AS connections, count(*) FILTER (WHERE missed) AS missed,
       count(*) FILTER (WHERE missed) / count(*) AS missed_share
FROM (SELECT *, epoch(CRSDepTime) / 60 + DepDelay < epoch(CRSArrTime) / 60 + ArrDelay AS missed FROM onward WHERE choice = 1)
GROUP BY ALL
