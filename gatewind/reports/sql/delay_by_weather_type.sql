WITH departures AS (SELECT * FROM ${timed_departures})
SELECT weather_type_dk,
       count(*) AS flights,
       avg((cancelled <> 0)::INT) AS cancel_rate,
       count(delay) AS timed_flights,
       avg(delay) AS avg_delay,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS p50_delay,
       list(delay ORDER BY delay NULLS LAST)[(9 * count(delay) + 9) // 10] AS p90_delay,
       avg(delay) - (SELECT avg(delay) FROM departures WHERE weather_type_dk = '000000') AS excess_delay
FROM departures
GROUP BY weather_type_dk
