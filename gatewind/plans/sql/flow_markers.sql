-- The marker of each of the five flows.
SELECT flow_name, coalesce(max(loaded_ts), TIMESTAMP '1970-01-01') AS marker_ts
FROM unnest(['stage_flights', 'stage_weather', 'dds_flights', 'dds_weather', 'fact_departure']) flows(flow_name)
LEFT JOIN load_markers USING (flow_name)
GROUP BY flow_name
