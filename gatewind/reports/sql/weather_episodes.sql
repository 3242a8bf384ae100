SELECT airport_dk,
       min(date_start) AS episode_start,
       nullif(arg_max(date_end, date_start), TIMESTAMP '3000-01-01') AS episode_end,
       weather_type_dk,
       count(*) AS versions,
       min(t) AS min_t,
       max(t) AS max_t,
       max(max_gws) AS max_gust
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY airport_dk ORDER BY date_start)
           - row_number() OVER (PARTITION BY airport_dk, weather_type_dk ORDER BY date_start) AS run
    FROM ${weather_history}
)
GROUP BY airport_dk, weather_type_dk, run
