-- The relation fact_target after an upsert of the relation fact_batch.
SELECT *, 'inserted' AS load_action, NULL::VARCHAR AS previous_author
FROM fact_batch
ANTI JOIN fact_target USING (flight_scheduled_ts, flight_number, airport_origin_dk, airport_destination_dk)
UNION ALL
SELECT *, 'kept', author
FROM fact_target
ANTI JOIN fact_batch USING (flight_scheduled_ts, flight_number, airport_origin_dk, airport_destination_dk)
UNION ALL
SELECT fact_target.* REPLACE (
           fact_batch.weather_type_dk AS weather_type_dk,
           fact_batch.flight_actual_time AS flight_actual_time,
           fact_batch.author AS author,
           fact_batch.loaded_ts AS loaded_ts
       ),
       'updated',
       fact_target.author
FROM fact_target
JOIN fact_batch USING (flight_scheduled_ts, flight_number, airport_origin_dk, airport_destination_dk)
