-- The view over a fact for which the hub is the only airport with a station.
WITH airports AS (SELECT * REPLACE (if(src_iata_id = 'JFK', 'KJFK', NULL) AS icao_code) FROM airports),
     mart_departures AS (SELECT * FROM ${fact_departure_full})
SELECT * FROM ${flights_full_data}
