SELECT flight_scheduled_ts, flight_number, airport_origin_dk, airport_destination_dk,
       (flight_actual_time + to_minutes(air_time))::DATE AS landing_date
FROM mart_departures
