SELECT feed, column_name, problem, count(*) AS faulty_values
FROM (
    SELECT 'flights' AS feed, column_name, 'malformed' AS problem FROM ${check_flight_types}
    UNION ALL
    SELECT 'weather', column_name, problem FROM ${check_weather_types}
)
GROUP BY ALL
