SELECT flight_scheduled_ts, flight_number, airport_origin_dk, airport_destination_dk,
       column_name, bad_value, author
FROM (
    SELECT *, 'airport_origin_dk' AS column_name, airport_origin_dk::VARCHAR AS bad_value
    FROM mart_departures WHERE airport_origin_dk NOT IN (SELECT dwh_dk FROM airports)
    UNION ALL
    SELECT *, 'airport_destination_dk', airport_destination_dk::VARCHAR
    FROM mart_departures WHERE airport_destination_dk NOT IN (SELECT dwh_dk FROM airports)
    UNION ALL
    SELECT *, 'weather_type_dk', weather_type_dk
    FROM mart_departures WHERE NOT regexp_full_match(weather_type_dk, '[01]{6}')
    UNION ALL
    SELECT *, 'cancellation_code', cancellation_code
    FROM mart_departures WHERE cancellation_code NOT IN ('A', 'B', 'C', 'D')
)
