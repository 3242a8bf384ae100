-- The well-formed raw flights, typed and cleaned, repeats included.
SELECT flight_year::INT AS flight_year,
       flight_quarter::INT AS flight_quarter,
       flight_month::INT AS flight_month,
       parsed_date AS flight_date,
       reporting_airline,
       coalesce(tail_number, '') AS tail_number,
       flight_number,
       origin,
       destination,
       crs_dep_time::INT // 100 * 60 + crs_dep_time::INT % 100 - (crs_dep_time::INT = 2400)::INT AS crs_dep_time,
       dep_time::INT // 100 * 60 + dep_time::INT % 100 - (dep_time::INT = 2400)::INT AS dep_time,
       dep_delay_min::DOUBLE AS dep_delay_min,
       round_even(cancelled, 0)::INT AS cancelled,
       cancellation_code,
       air_time::DOUBLE AS air_time,
       distance::DOUBLE AS distance,
       weather_delay::DOUBLE AS weather_delay,
       loaded_ts
FROM ${judged_flights}
WHERE len(faults) = 0
