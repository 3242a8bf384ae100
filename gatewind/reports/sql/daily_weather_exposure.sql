WITH pieces AS (
    SELECT *, date_diff('minute', greatest(date_start, midnight), least(date_end, midnight + INTERVAL 1 DAY)) AS length
    FROM (
        SELECT *, unnest(range(date_start::DATE::TIMESTAMP, date_end, INTERVAL 1 DAY)) AS midnight
        FROM ${weather_history}
        WHERE date_end <> TIMESTAMP '3000-01-01'
    )
)
SELECT airport_dk,
       midnight::DATE AS weather_date,
       sum(length)::BIGINT AS covered_minutes,
       sum(length * cold)::BIGINT AS cold_minutes,
       sum(length * rain)::BIGINT AS rain_minutes,
       sum(length * snow)::BIGINT AS snow_minutes,
       sum(length * thunderstorm)::BIGINT AS thunderstorm_minutes,
       sum(length * drizzle)::BIGINT AS drizzle_minutes,
       sum(length * fog_mist)::BIGINT AS fog_mist_minutes,
       sum(length * t) / sum(length) AS mean_t
FROM pieces
GROUP BY ALL
