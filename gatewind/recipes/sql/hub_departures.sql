WITH hub AS (SELECT dwh_dk FROM airports WHERE src_iata_id = 'JFK')
SELECT *
FROM mart_departures
WHERE airport_destination_dk = (FROM hub) OR (airport_origin_dk = (FROM hub) AND author = '30')
