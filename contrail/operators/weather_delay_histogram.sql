WITH banded AS (
  SELECT CASE WHEN WeatherDelay < 0 THEN '<0'
              WHEN WeatherDelay < 15 THEN '0-15'
              WHEN WeatherDelay < 30 THEN '15-30'
              WHEN WeatherDelay < 60 THEN '30-60'
              WHEN WeatherDelay < 120 THEN '60-120'
              WHEN WeatherDelay < 240 THEN '120-240'
              ELSE '240+' END AS label
  FROM flight_history WHERE WeatherDelay IS NOT NULL),
labels(label) AS (VALUES ('0-15'), ('15-30'), ('30-60'), ('60-120'), ('120-240'), ('240+'))
SELECT l.label, count(b.label) AS value
FROM labels l LEFT JOIN banded b ON b.label = l.label
GROUP BY l.label
UNION ALL
SELECT '<0' AS label, count(*) AS value FROM banded WHERE label = '<0' HAVING count(*) > 0
