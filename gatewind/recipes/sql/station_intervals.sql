SELECT icao_code,
       local_datetime AS date_start,
       strftime(
           lead(local_datetime, 1, TIMESTAMP '3000-01-01') OVER (PARTITION BY icao_code ORDER BY local_datetime),
           '%Y-%m-%d %H:%M:%S'
       ) AS date_end
FROM ${stage_weather_full}
