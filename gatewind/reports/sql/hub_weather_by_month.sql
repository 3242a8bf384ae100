SELECT if(airport_origin_iata_id = 'JFK', 'outbound', 'inbound') AS direction,
       flight_month,
       weather_condition,
       count(*) AS flights,
       count(*) FILTER (cancelled <> 0) AS cancelled_flights,
       avg(dep_delay_min) FILTER (cancelled = 0) AS avg_delay
FROM (SELECT *, (weather_type_dk = '000000')::SMALLINT AS clear FROM ${hub_flights_with_weather})
UNPIVOT (flag FOR weather_condition IN (cold, rain, snow, thunderstorm, drizzle, fog_mist, clear))
WHERE flag = 1
GROUP BY ALL
