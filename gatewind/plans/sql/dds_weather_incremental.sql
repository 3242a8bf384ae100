WITH marker AS (SELECT marker_ts FROM ${flow_markers} WHERE flow_name = 'dds_weather'),
earlier AS (
    WITH raw_weather AS (SELECT * FROM raw_weather WHERE loaded_ts <= (FROM marker))
    SELECT * FROM ${dds_weather_full}
)
SELECT rebuilt.*,
       CASE WHEN earlier.date_end IS NULL THEN 'inserted'
            WHEN earlier.date_end = rebuilt.date_end THEN 'kept'
            WHEN earlier.date_end = '3000-01-01 00:00:00' THEN 'closed'
            ELSE 'shortened' END AS load_action
FROM ${dds_weather_full} rebuilt
LEFT JOIN earlier USING (airport_dk, date_start)
