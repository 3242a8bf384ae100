SELECT icao_code, local_datetime, weather_type_dk, t, max_gws, w_speed, loaded_ts, reports
FROM ${classified_weather} seen
JOIN (SELECT icao_code, count(*) AS reports FROM ${typed_weather} GROUP BY icao_code) USING (icao_code)
QUALIFY local_datetime = max(local_datetime) OVER (PARTITION BY icao_code)
