SELECT flight_scheduled_ts, flight_number, airport_origin_dk, airport_destination_dk, cancellation_code, reason
FROM mart_departures
LEFT JOIN ${cancellation_reasons} USING (cancellation_code)
