WITH years AS (
  SELECT TailNum, ManufacturerYear::INTEGER AS built
  FROM airplanes WHERE regexp_full_match(ManufacturerYear, '[0-9]{4}'))
SELECT f.Carrier,
       count(*) AS flights,
       count(y.built) AS flights_with_year,
       avg(f.Year - y.built) AS mean_age,
       count(DISTINCT CASE WHEN y.built IS NOT NULL THEN f.TailNum END) AS tails_with_year
FROM flight_history f LEFT JOIN years y ON f.TailNum = y.TailNum
GROUP BY f.Carrier
