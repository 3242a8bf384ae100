SELECT flight_scheduled_ts, flight_number, airport_origin_dk, airport_destination_dk,
       concat_ws(
           ',',
           if(kept.distance IS DISTINCT FROM rebuilt.distance, 'distance', NULL),
           if(kept.tail_number IS DISTINCT FROM rebuilt.tail_number, 'tail_number', NULL),
           if(kept.airline IS DISTINCT FROM rebuilt.airline, 'airline', NULL),
           if(kept.dep_delay_min IS DISTINCT FROM rebuilt.dep_delay_min, 'dep_delay_min', NULL),
           if(kept.cancelled IS DISTINCT FROM rebuilt.cancelled, 'cancelled', NULL),
           if(kept.cancellation_code IS DISTINCT FROM rebuilt.cancellation_code, 'cancellation_code', NULL),
           if(kept.t IS DISTINCT FROM rebuilt.t, 't', NULL),
           if(kept.max_gws IS DISTINCT FROM rebuilt.max_gws, 'max_gws', NULL),
           if(kept.w_speed IS DISTINCT FROM rebuilt.w_speed, 'w_speed', NULL),
           if(kept.air_time IS DISTINCT FROM rebuilt.air_time, 'air_time', NULL)
       ) AS stale_columns,
       kept.dep_delay_min AS stored_delay,
       rebuilt.dep_delay_min AS rebuilt_delay,
       kept.cancelled AS stored_cancelled,
       rebuilt.cancelled AS rebuilt_cancelled
FROM ${fact_departure_incremental} kept
JOIN ${fact_departure_full} rebuilt
    USING (flight_scheduled_ts, flight_number, airport_origin_dk, airport_destination_dk)
WHERE stale_columns <> ''
