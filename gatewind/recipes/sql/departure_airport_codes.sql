SELECT flight_scheduled_ts, flight_number, airport_origin_dk, airport_destination_dk,
       leaving.src_iata_id AS airport_origin_iata_id,
       landing.src_iata_id AS airport_destination_iata_id
FROM mart_departures
LEFT JOIN airports leaving ON leaving.dwh_dk = airport_origin_dk
LEFT JOIN airports landing ON landing.dwh_dk = airport_destination_dk
