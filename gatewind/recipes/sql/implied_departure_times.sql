SELECT flight_scheduled_ts, flight_number, airport_origin_dk, airport_destination_dk, flight_actual_time,
       flight_scheduled_ts + to_minutes(dep_delay_min) AS implied_time
FROM mart_departures
