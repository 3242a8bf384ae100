SELECT airport_origin_dk,
       nearby_flights,
       count(*) AS flights,
       avg(delay) AS avg_delay,
       avg(delay) FILTER (weather_type_dk = '000000') AS avg_delay_clear
FROM (
    SELECT *,
           count(*) OVER (
               PARTITION BY airport_origin_dk
               ORDER BY flight_scheduled_ts
               RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 30 MINUTE FOLLOWING
           ) - 1 AS nearby_flights
    FROM ${timed_departures}
)
GROUP BY ALL
