SELECT flight_scheduled_ts, flight_number, airport_origin_dk, airport_destination_dk,
       airport_dk, date_start, weather_archive.weather_type_dk
FROM mart_departures
JOIN weather_archive
    ON airport_dk = airport_origin_dk AND date_start <= flight_scheduled_ts AND flight_scheduled_ts < date_end
