-- Staging is built again for every load, from the rows loaded up to it.
WITH known AS (
    SELECT as_of_ts, flight_date, flight_number, origin, destination, crs_dep_time,
           first_value(reporting_airline) OVER versions AS airline, cancelled, dep_delay_min
    FROM ${typed_flights}
    JOIN (SELECT DISTINCT loaded_ts AS as_of_ts FROM raw_flights) ON loaded_ts <= as_of_ts
    WINDOW versions AS (
        PARTITION BY as_of_ts, flight_date, flight_number, origin, destination, crs_dep_time
        ORDER BY loaded_ts, flight_year, flight_quarter, flight_month, reporting_airline, tail_number,
                 dep_time NULLS FIRST, dep_delay_min NULLS FIRST, cancelled
    )
    QUALIFY lead(loaded_ts) OVER versions IS NULL
),
compared AS (
    SELECT *,
           lag(cancelled) OVER loads IS NOT NULL AND (
               lag(cancelled) OVER loads <> cancelled
               OR lag(dep_delay_min) OVER loads IS DISTINCT FROM dep_delay_min
           ) AS restated
    FROM known
    WINDOW loads AS (PARTITION BY flight_date, flight_number, origin, destination, crs_dep_time ORDER BY as_of_ts)
)
SELECT as_of_ts,
       airline AS reporting_airline,
       strftime(flight_date, '%Y-%m') AS year_month,
       count(*) AS flights,
       count(*) FILTER (cancelled <> 0) AS cancelled_flights,
       avg(dep_delay_min) FILTER (cancelled = 0) AS avg_delay,
       count(*) FILTER (restated) AS restated_flights
FROM compared
GROUP BY ALL
