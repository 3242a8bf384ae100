SELECT flight_date, flight_number, origin, destination, crs_dep_time,
       flight_date + to_minutes(crs_dep_time) AS scheduled_ts
FROM ${typed_flights}
