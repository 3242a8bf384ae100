SELECT flight_scheduled_ts, flight_number, airport_origin_dk, airport_destination_dk,
       weather_type_dk, cold, rain, snow, thunderstorm, drizzle, fog_mist
FROM mart_departures
LEFT JOIN ${weather_types} USING (weather_type_dk)
