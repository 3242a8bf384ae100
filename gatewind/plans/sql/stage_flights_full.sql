-- Per flight key, the last version, with the period and airline of the first.
SELECT * REPLACE (
           first_value(flight_year) OVER versions AS flight_year,
           first_value(flight_quarter) OVER versions AS flight_quarter,
           first_value(flight_month) OVER versions AS flight_month,
           first_value(reporting_airline) OVER versions AS reporting_airline
       )
FROM ${typed_flights}
WINDOW versions AS (
    PARTITION BY flight_date, flight_number, origin, destination, crs_dep_time
    ORDER BY loaded_ts, flight_year, flight_quarter, flight_month, reporting_airline, tail_number,
             dep_time NULLS FIRST, dep_delay_min NULLS FIRST, cancelled,
             cancellation_code NULLS FIRST, air_time NULLS FIRST, distance, weather_delay NULLS FIRST
)
QUALIFY lead(loaded_ts) OVER versions IS NULL
