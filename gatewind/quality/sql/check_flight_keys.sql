WITH sightings AS (
    SELECT flight_date, flight_number, origin, destination, crs_dep_time, reporting_airline, loaded_ts,
           (flight_year, flight_quarter, flight_month, reporting_airline, tail_number, dep_time,
            dep_delay_min, cancelled, cancellation_code, air_time, distance, weather_delay) AS content
    FROM ${typed_flights}
)
SELECT flight_date, flight_number, origin, destination, crs_dep_time,
       count(*) AS raw_rows,
       count(DISTINCT content) AS versions,
       count(DISTINCT loaded_ts) AS loads,
       count(DISTINCT reporting_airline) AS airlines,
       count(DISTINCT (loaded_ts, content)) > count(DISTINCT loaded_ts) AS has_conflict
FROM sightings
GROUP BY ALL
HAVING count(*) > 1
