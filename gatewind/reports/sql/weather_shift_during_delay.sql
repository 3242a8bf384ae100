WITH history AS (SELECT * FROM ${weather_history})
SELECT airport_origin_dk,
       due.weather_type_dk AS scheduled_type,
       leaving.weather_type_dk AS actual_type,
       count(*) AS flights,
       avg(dep_delay_minutes) AS avg_delay,
       max(dep_delay_minutes) AS max_delay
FROM ${dds_flights_full} flight
ASOF JOIN history due ON due.airport_dk = airport_origin_dk AND flight_dep_scheduled_ts >= due.date_start
ASOF JOIN history leaving ON leaving.airport_dk = airport_origin_dk AND flight_dep_actual_ts >= leaving.date_start
WHERE flight_dep_scheduled_ts < due.date_end AND flight_dep_actual_ts < leaving.date_end
GROUP BY ALL
