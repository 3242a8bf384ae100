WITH sources AS (
    SELECT 'stage_flights' AS flow_name, loaded_ts FROM raw_flights
    UNION ALL SELECT 'stage_weather', loaded_ts FROM raw_weather
    UNION ALL SELECT unnest(['dds_flights', 'fact_departure']), loaded_ts FROM ${stage_flights_full}
    UNION ALL SELECT 'dds_weather', loaded_ts FROM ${stage_weather_full}
)
SELECT flows.flow_name,
       marker_ts,
       min(loaded_ts) AS ts1,
       max(loaded_ts) AS ts2,
       count(*) FILTER (loaded_ts > marker_ts) AS pending_rows,
       count(DISTINCT loaded_ts) FILTER (loaded_ts > marker_ts) AS pending_loads,
       coalesce(max(loaded_ts), marker_ts) AS next_marker_ts
FROM ${flow_markers} flows
LEFT JOIN sources ON sources.flow_name = flows.flow_name AND loaded_ts >= marker_ts
GROUP BY flows.flow_name, marker_ts
