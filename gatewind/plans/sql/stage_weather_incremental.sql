WITH marker AS (SELECT marker_ts FROM ${flow_markers} WHERE flow_name = 'stage_weather'),
arrivals AS (
    SELECT icao_code, local_datetime, max(loaded_ts) AS last_load FROM ${typed_weather} GROUP BY ALL
)
SELECT staged.*,
       CASE WHEN loaded_ts > (FROM marker) THEN 'inserted'
            WHEN last_load > (FROM marker) THEN 'ignored'
            ELSE 'kept' END AS load_action
FROM ${stage_weather_full} staged
NATURAL JOIN arrivals
