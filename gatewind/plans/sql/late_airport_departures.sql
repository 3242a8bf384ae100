-- Flights with exactly one known end, which has weather; shown by their codes, not their keys.
SELECT origin_code AS airport_origin_iata_id,
       dest_code AS airport_destination_iata_id,
       weather_type_dk,
       flight_dep_scheduled_ts AS flight_scheduled_ts,
       flight_dep_actual_ts AS flight_actual_time,
       flight_number_reporting_airline AS flight_number,
       distance,
       tail_number,
       report_airline AS airline,
       round_even(dep_delay_minutes, 0)::INT AS dep_delay_min,
       cancelled::SMALLINT AS cancelled,
       cancellation_code,
       t::DOUBLE AS t,
       max_gws,
       w_speed,
       round_even(air_time, 0)::INT AS air_time,
       '30' AS author,
       greatest(flights.loaded_ts, weather.loaded_ts) AS loaded_ts
FROM ${dds_flights_full} flights
JOIN ${weather_history} weather
  ON airport_dk = coalesce(airport_origin_dk, airport_dest_dk)
 AND date_start <= flight_dep_scheduled_ts AND flight_dep_scheduled_ts < date_end
WHERE airport_origin_dk IS NULL OR airport_dest_dk IS NULL
