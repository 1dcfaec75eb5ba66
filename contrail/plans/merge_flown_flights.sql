WITH stored AS (SELECT DISTINCT * FROM flight_history),
newest AS (
  SELECT * FROM flown_flights
  QUALIFY row_number() OVER (PARTITION BY Carrier, FlightNum, FlightDate, Origin, Dest ORDER BY record_id DESC) = 1),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(FlightDate AS DATE) END AS day
  FROM newest)
SELECT s.* REPLACE (CASE WHEN r.record_id IS NULL THEN s.Distance ELSE r.Distance END AS Distance,
                    CASE WHEN r.record_id IS NULL THEN s.DepDelay ELSE r.DepDelay END AS DepDelay,
                    CASE WHEN r.record_id IS NULL THEN s.ArrDelay ELSE r.ArrDelay END AS ArrDelay), r.record_id
FROM stored s LEFT JOIN newest r
  ON (s.Carrier, s.FlightNum, s.FlightDate, s.Origin, s.Dest) IS NOT DISTINCT FROM (r.Carrier, r.FlightNum, r.FlightDate, r.Origin, r.Dest)
UNION ALL
SELECT year(day), month(day), day(day), isodow(day), FlightDate, Carrier, NULL, FlightNum, Origin, Dest, Distance, NULL,
       DepDelay, ArrDelay, NULL, NULL, NULL, NULL, NULL, record_id
FROM dated d
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE (s.Carrier, s.FlightNum, s.FlightDate, s.Origin, s.Dest)
                  IS NOT DISTINCT FROM (d.Carrier, d.FlightNum, d.FlightDate, d.Origin, d.Dest))
