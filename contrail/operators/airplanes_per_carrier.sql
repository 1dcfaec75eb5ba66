SELECT Carrier,
       coalesce(list_sort(list(DISTINCT TailNum) FILTER (WHERE TailNum IS NOT NULL)), []::VARCHAR[]) AS TailNumbers,
       len(coalesce(list(DISTINCT TailNum) FILTER (WHERE TailNum IS NOT NULL), []::VARCHAR[]))::BIGINT AS FleetCount
FROM flight_history
GROUP BY Carrier
