-- The well-formed rows of both feeds, with their key and their content as text.
SELECT 'flights' AS feed,
       loaded_ts,
       flight_date AS event_date,
       [flight_date::VARCHAR, flight_number, origin, destination, crs_dep_time::VARCHAR] AS row_key,
       flight::VARCHAR AS content
FROM ${typed_flights} flight
UNION ALL
SELECT 'weather', loaded_ts, local_datetime::DATE, [icao_code, local_datetime::VARCHAR], report::VARCHAR
FROM ${typed_weather} report
