SELECT loaded_ts, count(*) AS raw_rows
FROM raw_weather
WHERE loaded_ts <= (SELECT marker_ts FROM ${flow_markers} WHERE flow_name = 'stage_weather')
GROUP BY loaded_ts
