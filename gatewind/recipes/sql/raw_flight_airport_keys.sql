SELECT flight_date, flight_number, origin, destination, crs_dep_time,
       leaving.dwh_dk AS airport_origin_dk,
       landing.dwh_dk AS airport_dest_dk
FROM raw_flights
LEFT JOIN airports leaving ON leaving.src_iata_id = origin
LEFT JOIN airports landing ON landing.src_iata_id = destination
