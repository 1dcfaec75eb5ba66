SELECT _id, Carrier, DayOfMonth, DayOfWeek, DayOfYear, DepDelay, Dest, Distance,
       CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN try_strptime(FlightDate, '%Y-%m-%d')::DATE
            WHEN regexp_full_match(FlightDate, '[0-9]{8}') THEN try_strptime(FlightDate, '%Y%m%d')::DATE
            WHEN regexp_matches(FlightDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T')
                 THEN try_strptime(substr(FlightDate, 1, 10), '%Y-%m-%d')::DATE END AS FlightDate,
       FlightNum, Origin, ts AS Timestamp
FROM (SELECT *, CASE WHEN regexp_full_match(Timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                     THEN try_strptime(Timestamp, ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) END AS ts
      FROM queued_requests)
WHERE ts >= TIMESTAMP '{day}' AND ts < TIMESTAMP '{day}' + INTERVAL 1 DAY
