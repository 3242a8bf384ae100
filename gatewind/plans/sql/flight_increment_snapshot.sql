SELECT DISTINCT * EXCLUDE (loaded_ts)
FROM ${typed_flights}
WHERE loaded_ts > (SELECT marker_ts FROM ${flow_markers} WHERE flow_name = 'stage_flights')
