SELECT airline,
       year_month,
       count(*) AS flights,
       count(code) AS cancelled_flights,
       count(*) FILTER (code = 'A') AS carrier,
       count(*) FILTER (code = 'B') AS weather,
       count(*) FILTER (code = 'C') AS national_air_system,
       count(*) FILTER (code = 'D') AS security,
       count(*) FILTER (code NOT IN ('A', 'B', 'C', 'D')) AS unknown_reason,
       count(*) FILTER (code = 'B' AND weather_type_dk = '000000') AS weather_in_clear
FROM (SELECT *, if(cancelled <> 0, coalesce(cancellation_code, '?'), NULL) AS code FROM ${timed_departures})
GROUP BY ALL
