WITH starts AS (SELECT airport_dk, min(date_start) AS since FROM ${weather_history} GROUP BY airport_dk)
SELECT flight_dep_scheduled_ts, flight_number_reporting_airline, origin_code, dest_code,
       airport_origin_dk, airport_dest_dk,
       CASE WHEN airport_origin_dk IS NULL OR airport_dest_dk IS NULL THEN 'unknown_airport'
            WHEN leaving.since IS NULL AND landing.since IS NULL THEN 'no_history'
            ELSE 'outside_history' END AS cause,
       least(leaving.since, landing.since) AS first_weather_ts
FROM ${dds_flights_full} flight
ANTI JOIN ${fact_departure_full} fact
    ON fact.flight_scheduled_ts = flight_dep_scheduled_ts
    AND fact.flight_number = flight_number_reporting_airline
    AND fact.airport_origin_dk = flight.airport_origin_dk
    AND fact.airport_destination_dk = airport_dest_dk
LEFT JOIN starts leaving ON leaving.airport_dk = airport_origin_dk
LEFT JOIN starts landing ON landing.airport_dk = airport_dest_dk
