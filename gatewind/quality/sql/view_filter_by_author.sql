SELECT author,
       count(*) AS fact_rows,
       count(*) FILTER (hub IN (airport_origin_dk, airport_destination_dk)) AS hub_rows,
       count(*) FILTER (airport_destination_dk = hub OR (airport_origin_dk = hub AND author = '30')) AS view_rows,
       count(*) FILTER (hub IN (airport_origin_dk, airport_destination_dk) AND author = '30') AS strict_rows,
       max(loaded_ts) AS last_loaded_ts
FROM (SELECT *, (SELECT dwh_dk FROM airports WHERE src_iata_id = 'JFK') AS hub FROM mart_departures)
GROUP BY author
