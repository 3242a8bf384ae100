SELECT kinds.*,
       count(date_start) AS versions,
       count(DISTINCT airport_dk) AS airport_count,
       min(date_start) AS first_seen,
       max(date_start) AS last_seen
FROM ${weather_types} kinds
LEFT JOIN ${weather_history} history USING (weather_type_dk)
GROUP BY ALL
