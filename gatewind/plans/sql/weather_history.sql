-- One version per observation of a known station.
WITH stations AS (SELECT icao_code, min(dwh_dk) AS airport_dk FROM airports GROUP BY icao_code)
SELECT airport_dk,
       seen.* EXCLUDE (icao_code, local_datetime, loaded_ts),
       local_datetime AS date_start,
       lead(local_datetime, 1, TIMESTAMP '3000-01-01')
           OVER (PARTITION BY airport_dk ORDER BY local_datetime) AS date_end,
       loaded_ts
FROM ${classified_weather} seen
JOIN stations USING (icao_code)
