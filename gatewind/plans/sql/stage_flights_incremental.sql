WITH marker AS (SELECT marker_ts FROM ${flow_markers} WHERE flow_name = 'stage_flights'),
arrivals AS (
    SELECT flight_date, flight_number, origin, destination, crs_dep_time, min(loaded_ts) AS first_load
    FROM ${typed_flights}
    GROUP BY ALL
)
SELECT staged.*,
       CASE WHEN first_load > (FROM marker) THEN 'inserted'
            WHEN loaded_ts > (FROM marker) THEN 'updated'
            ELSE 'kept' END AS load_action
FROM ${stage_flights_full} staged
NATURAL JOIN arrivals
