-- The view over the shared fact table after our load, beside the view before it.
WITH upserted AS (
    SELECT * REPLACE (if(load_action = 'kept', loaded_ts, TIMESTAMP '2024-07-01') AS loaded_ts)
    FROM ${mart_takeover_upsert}
),
earlier AS (SELECT * FROM ${flights_full_data}),
shown AS (WITH mart_departures AS (SELECT * FROM upserted) SELECT * FROM ${flights_full_data})
SELECT shown.*,
       upserted.loaded_ts,
       CASE WHEN earlier.airline IS NULL THEN 'added'
            WHEN earlier IS DISTINCT FROM shown THEN 'changed'
            ELSE 'same' END AS view_change
FROM shown
JOIN upserted USING (flight_scheduled_ts, flight_number, airport_origin_dk, airport_destination_dk)
LEFT JOIN earlier USING (flight_scheduled_ts, flight_number, airport_origin_dk, airport_destination_dk)
