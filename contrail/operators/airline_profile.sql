WITH fleets AS (
  SELECT Carrier,
         coalesce(list_sort(list(DISTINCT TailNum) FILTER (WHERE TailNum IS NOT NULL)), []::VARCHAR[]) AS TailNumbers
  FROM flight_history GROUP BY Carrier)
SELECT coalesce(a.CarrierCode, f.Carrier) AS CarrierCode, a.Name, a.url, a.domain, a.logo_url, a.summary,
       f.TailNumbers, len(f.TailNumbers)::BIGINT AS FleetCount
FROM airlines a FULL JOIN fleets f ON a.CarrierCode = f.Carrier
