SELECT *
FROM raw_flights
WHERE loaded_ts > (SELECT marker_ts FROM ${flow_markers} WHERE flow_name = 'stage_flights')
