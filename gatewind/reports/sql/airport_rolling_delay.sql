WITH departures AS (SELECT *, flight_scheduled_ts::DATE AS flown FROM ${timed_departures}),
calendar AS (
    SELECT airport_origin_dk, unnest(generate_series(min(flown), max(flown), INTERVAL 1 DAY))::DATE AS flight_date
    FROM departures
    GROUP BY airport_origin_dk
),
counted AS (
    SELECT *, flown + age::INT AS flight_date FROM (SELECT *, unnest(range(7)) AS age FROM departures)
)
SELECT airport_origin_dk,
       flight_date,
       count(*) FILTER (age = 0) AS flights,
       count(*) FILTER (age = 0 AND cancelled <> 0) AS cancelled_flights,
       avg(delay) FILTER (age = 0) AS avg_delay,
       count(age) AS flights_7d,
       avg(delay) AS avg_delay_7d
FROM calendar
LEFT JOIN counted USING (airport_origin_dk, flight_date)
GROUP BY ALL
