-- Of the columns that an update keeps, only the actual date can differ from a rebuild.
WITH marker AS (SELECT marker_ts FROM ${flow_markers} WHERE flow_name = 'dds_flights'),
earlier AS (
    WITH raw_flights AS (SELECT * FROM raw_flights WHERE loaded_ts <= (FROM marker))
    SELECT * FROM ${dds_flights_full}
)
SELECT rebuilt.* REPLACE (
           if(earlier.loaded_ts IS NULL, rebuilt.flight_actual_date, earlier.flight_actual_date)
               AS flight_actual_date
       ),
       CASE WHEN earlier.loaded_ts IS NULL THEN 'inserted'
            WHEN rebuilt.loaded_ts > (FROM marker) THEN 'updated'
            ELSE 'kept' END AS load_action
FROM ${dds_flights_full} rebuilt
LEFT JOIN earlier USING (flight_dep_scheduled_ts, flight_number_reporting_airline, origin_code, dest_code)
