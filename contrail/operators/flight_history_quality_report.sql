SELECT 'repeated_row' AS check, (SELECT count(*) FROM flight_history) - (SELECT count(*) FROM (SELECT DISTINCT * FROM flight_history)) AS failing_rows
UNION ALL
SELECT 'null_Year', count(*) FILTER (WHERE Year IS NULL) FROM flight_history
UNION ALL
SELECT 'null_Month', count(*) FILTER (WHERE Month IS NULL) FROM flight_history
UNION ALL
SELECT 'null_DayofMonth', count(*) FILTER (WHERE DayofMonth IS NULL) FROM flight_history
UNION ALL
SELECT 'null_DayOfWeek', count(*) FILTER (WHERE DayOfWeek IS NULL) FROM flight_history
UNION ALL
SELECT 'null_FlightDate', count(*) FILTER (WHERE FlightDate IS NULL) FROM flight_history
UNION ALL
SELECT 'null_Carrier', count(*) FILTER (WHERE Carrier IS NULL) FROM flight_history
UNION ALL
SELECT 'null_TailNum', count(*) FILTER (WHERE TailNum IS NULL) FROM flight_history
UNION ALL
SELECT 'null_FlightNum', count(*) FILTER (WHERE FlightNum IS NULL) FROM flight_history
UNION ALL
SELECT 'null_Origin', count(*) FILTER (WHERE Origin IS NULL) FROM flight_history
UNION ALL
SELECT 'null_Dest', count(*) FILTER (WHERE Dest IS NULL) FROM flight_history
UNION ALL
SELECT 'null_Distance', count(*) FILTER (WHERE Distance IS NULL) FROM flight_history
UNION ALL
SELECT 'null_AirTime', count(*) FILTER (WHERE AirTime IS NULL) FROM flight_history
UNION ALL
SELECT 'null_DepDelay', count(*) FILTER (WHERE DepDelay IS NULL) FROM flight_history
UNION ALL
SELECT 'null_ArrDelay', count(*) FILTER (WHERE ArrDelay IS NULL) FROM flight_history
UNION ALL
SELECT 'null_CRSDepTime', count(*) FILTER (WHERE CRSDepTime IS NULL) FROM flight_history
UNION ALL
SELECT 'null_CRSArrTime', count(*) FILTER (WHERE CRSArrTime IS NULL) FROM flight_history
UNION ALL
SELECT 'null_DepTime', count(*) FILTER (WHERE DepTime IS NULL) FROM flight_history
UNION ALL
SELECT 'null_ArrTime', count(*) FILTER (WHERE ArrTime IS NULL) FROM flight_history
UNION ALL
SELECT 'null_WeatherDelay', count(*) FILTER (WHERE WeatherDelay IS NULL) FROM flight_history
UNION ALL
SELECT 'bad_clock_CRSDepTime', count(*) FILTER (WHERE CRSDepTime IS NOT NULL AND NOT coalesce((regexp_full_match(CRSDepTime, '[0-9]{3,4}') AND substr(lpad(CRSDepTime, 4, '0'), 1, 2)::INTEGER <= 24 AND substr(lpad(CRSDepTime, 4, '0'), 3, 2)::INTEGER <= 59), false)) FROM flight_history
UNION ALL
SELECT 'bad_clock_CRSArrTime', count(*) FILTER (WHERE CRSArrTime IS NOT NULL AND NOT coalesce((regexp_full_match(CRSArrTime, '[0-9]{3,4}') AND substr(lpad(CRSArrTime, 4, '0'), 1, 2)::INTEGER <= 24 AND substr(lpad(CRSArrTime, 4, '0'), 3, 2)::INTEGER <= 59), false)) FROM flight_history
UNION ALL
SELECT 'bad_clock_DepTime', count(*) FILTER (WHERE DepTime IS NOT NULL AND NOT coalesce((regexp_full_match(DepTime, '[0-9]{3,4}') AND substr(lpad(DepTime, 4, '0'), 1, 2)::INTEGER <= 24 AND substr(lpad(DepTime, 4, '0'), 3, 2)::INTEGER <= 59), false)) FROM flight_history
UNION ALL
SELECT 'bad_clock_ArrTime', count(*) FILTER (WHERE ArrTime IS NOT NULL AND NOT coalesce((regexp_full_match(ArrTime, '[0-9]{3,4}') AND substr(lpad(ArrTime, 4, '0'), 1, 2)::INTEGER <= 24 AND substr(lpad(ArrTime, 4, '0'), 3, 2)::INTEGER <= 59), false)) FROM flight_history
UNION ALL
SELECT 'short_clock_CRSDepTime', count(*) FILTER (WHERE coalesce((regexp_full_match(CRSDepTime, '[0-9]{3,4}') AND substr(lpad(CRSDepTime, 4, '0'), 1, 2)::INTEGER <= 24 AND substr(lpad(CRSDepTime, 4, '0'), 3, 2)::INTEGER <= 59), false) AND length(CRSDepTime) = 3) FROM flight_history
UNION ALL
SELECT 'short_clock_CRSArrTime', count(*) FILTER (WHERE coalesce((regexp_full_match(CRSArrTime, '[0-9]{3,4}') AND substr(lpad(CRSArrTime, 4, '0'), 1, 2)::INTEGER <= 24 AND substr(lpad(CRSArrTime, 4, '0'), 3, 2)::INTEGER <= 59), false) AND length(CRSArrTime) = 3) FROM flight_history
UNION ALL
SELECT 'short_clock_DepTime', count(*) FILTER (WHERE coalesce((regexp_full_match(DepTime, '[0-9]{3,4}') AND substr(lpad(DepTime, 4, '0'), 1, 2)::INTEGER <= 24 AND substr(lpad(DepTime, 4, '0'), 3, 2)::INTEGER <= 59), false) AND length(DepTime) = 3) FROM flight_history
UNION ALL
SELECT 'short_clock_ArrTime', count(*) FILTER (WHERE coalesce((regexp_full_match(ArrTime, '[0-9]{3,4}') AND substr(lpad(ArrTime, 4, '0'), 1, 2)::INTEGER <= 24 AND substr(lpad(ArrTime, 4, '0'), 3, 2)::INTEGER <= 59), false) AND length(ArrTime) = 3) FROM flight_history
UNION ALL
SELECT 'date_mismatch', count(*) FILTER (WHERE d IS NULL OR NOT (year(d) IS NOT DISTINCT FROM Year AND month(d) IS NOT DISTINCT FROM Month AND day(d) IS NOT DISTINCT FROM DayofMonth AND isodow(d) IS NOT DISTINCT FROM DayOfWeek))
FROM (SELECT *, CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(FlightDate, '%Y-%m-%d')::DATE END AS d FROM flight_history)
UNION ALL
SELECT 'same_airports', count(*) FILTER (WHERE Origin = Dest) FROM flight_history
UNION ALL
SELECT 'delay_time_mismatch', count(*) FILTER (WHERE (DepDelay IS NULL) <> (DepTime IS NULL)) FROM flight_history
