SELECT flight_scheduled_ts, flight_number, airport_origin_dk, airport_destination_dk,
       airport_dk, date_start, weather.weather_type_dk
FROM (
    SELECT *, unnest([airport_origin_dk, airport_destination_dk]) AS end_dk, unnest([1, 2]) AS preference
    FROM mart_departures
) ends
ASOF JOIN ${weather_history} weather ON end_dk = airport_dk AND flight_scheduled_ts >= date_start
WHERE flight_scheduled_ts < date_end
QUALIFY 1 = row_number() OVER (
    PARTITION BY flight_scheduled_ts, flight_number, airport_origin_dk, airport_destination_dk ORDER BY preference
)
