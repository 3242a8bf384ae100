SELECT 'stage_flights' AS flow_name, max(loaded_ts) AS loaded_ts FROM raw_flights HAVING count(*) > 0
UNION ALL
SELECT 'stage_weather', max(loaded_ts) FROM raw_weather HAVING count(*) > 0
