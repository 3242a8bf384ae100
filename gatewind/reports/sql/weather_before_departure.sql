SELECT flight_dep_scheduled_ts, flight_number_reporting_airline, origin_code, dest_code,
       count(date_start) AS observations,
       count(*) FILTER (1 IN (rain, snow, drizzle)) AS wet_observations,
       min(t) AS min_t,
       max(max_gws) AS max_gust
FROM ${dds_flights_full} flight
LEFT JOIN ${weather_history} weather
    ON airport_dk = airport_origin_dk
    AND date_start > flight_dep_scheduled_ts - INTERVAL 6 HOUR
    AND date_start <= flight_dep_scheduled_ts
GROUP BY ALL
