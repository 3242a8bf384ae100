-- The fact of all raw rows, beside the fact of those that aren't stamped with a staging marker.
WITH earlier AS (SELECT * FROM ${fact_departure_full}),
wrong AS (SELECT flow_name, max(loaded_ts) AS loaded_ts FROM load_markers GROUP BY flow_name),
remaining AS (
    WITH raw_flights AS (
             SELECT * FROM raw_flights ANTI JOIN (FROM wrong WHERE flow_name = 'stage_flights') USING (loaded_ts)
         ),
         raw_weather AS (
             SELECT * FROM raw_weather ANTI JOIN (FROM wrong WHERE flow_name = 'stage_weather') USING (loaded_ts)
         )
    SELECT * FROM ${fact_departure_full}
)
SELECT *, 'deleted' AS load_action
FROM earlier
ANTI JOIN remaining USING (flight_scheduled_ts, flight_number, airport_origin_dk, airport_destination_dk)
UNION ALL
SELECT *, 'restated' FROM (FROM remaining EXCEPT FROM earlier)
UNION ALL
SELECT *, 'kept' FROM (FROM remaining INTERSECT FROM earlier)
