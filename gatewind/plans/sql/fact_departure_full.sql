-- Each keyed flight with the origin's version in force, else the destination's.
WITH ends AS (
    SELECT *, unnest([airport_origin_dk, airport_dest_dk]) AS end_dk, unnest([1, 2]) AS preference
    FROM ${dds_flights_full}
    WHERE airport_origin_dk IS NOT NULL AND airport_dest_dk IS NOT NULL
)
SELECT airport_origin_dk,
       airport_dest_dk AS airport_destination_dk,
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
       greatest(ends.loaded_ts, weather.loaded_ts) AS loaded_ts
FROM ends
ASOF JOIN ${weather_history} weather ON end_dk = airport_dk AND flight_dep_scheduled_ts >= date_start
WHERE flight_dep_scheduled_ts < date_end
QUALIFY 1 = row_number() OVER (
    PARTITION BY flight_dep_scheduled_ts, flight_number_reporting_airline, origin_code, dest_code
    ORDER BY preference
)
