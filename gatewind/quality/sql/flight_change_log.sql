WITH states AS (
    SELECT *
    FROM ${typed_flights}
    QUALIFY lead(loaded_ts) OVER (
        PARTITION BY flight_date, flight_number, origin, destination, crs_dep_time, loaded_ts
        ORDER BY flight_year, flight_quarter, flight_month, reporting_airline, tail_number,
                 dep_time NULLS FIRST, dep_delay_min NULLS FIRST, cancelled,
                 cancellation_code NULLS FIRST, air_time NULLS FIRST, distance, weather_delay NULLS FIRST
    ) IS NULL
),
paired AS (
    SELECT *,
           lag(states) OVER (
               PARTITION BY flight_date, flight_number, origin, destination, crs_dep_time ORDER BY loaded_ts
           ) AS was
    FROM states
)
SELECT flight_date, flight_number, origin, destination, crs_dep_time, loaded_ts,
       was.loaded_ts AS previous_loaded_ts,
       concat_ws(
           ',',
           if(tail_number IS DISTINCT FROM was.tail_number, 'tail_number', NULL),
           if(dep_time IS DISTINCT FROM was.dep_time, 'dep_time', NULL),
           if(dep_delay_min IS DISTINCT FROM was.dep_delay_min, 'dep_delay_min', NULL),
           if(cancelled IS DISTINCT FROM was.cancelled, 'cancelled', NULL),
           if(cancellation_code IS DISTINCT FROM was.cancellation_code, 'cancellation_code', NULL),
           if(air_time IS DISTINCT FROM was.air_time, 'air_time', NULL),
           if(distance IS DISTINCT FROM was.distance, 'distance', NULL),
           if(weather_delay IS DISTINCT FROM was.weather_delay, 'weather_delay', NULL)
       ) AS changed_columns,
       was.dep_delay_min AS old_delay,
       dep_delay_min AS new_delay,
       was.cancelled AS old_cancelled,
       cancelled AS new_cancelled
FROM paired
WHERE was.loaded_ts IS NOT NULL AND changed_columns <> ''
