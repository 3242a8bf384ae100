-- The daily means that station days are clustered by.
SELECT icao_code,
       local_datetime::DATE AS weather_date,
       avg(air_temp) AS mean_temp,
       avg(p_sea_lvl) AS mean_pressure,
       avg(humidity) AS mean_humidity,
       avg(visibility) AS mean_visibility
FROM ${stage_weather_full}
GROUP BY ALL
