SELECT airport_origin_dk,
       date_trunc('hour', flight_scheduled_ts) AS hour_start,
       count(*) AS flights,
       count(*) FILTER (cancelled <> 0) AS cancelled_flights,
       count(*) FILTER (delay >= 15) AS late_flights,
       avg(delay) AS avg_delay
FROM ${timed_departures}
GROUP BY ALL
