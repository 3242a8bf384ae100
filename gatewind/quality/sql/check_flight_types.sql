SELECT flight_date, flight_number, origin, destination, crs_dep_time, loaded_ts,
       fault.name AS column_name,
       fault.text AS raw_value
FROM (SELECT *, unnest(faults) AS fault FROM ${judged_flights})
