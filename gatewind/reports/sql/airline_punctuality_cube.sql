SELECT grouping(airline, airport_origin_dk, year_month)::INT AS total_level,
       airline, airport_origin_dk, year_month,
       count(*) AS flights,
       count(*) FILTER (cancelled <> 0) AS cancelled_flights,
       avg((delay < 15)::INT) AS on_time_rate,
       avg(delay) AS avg_delay,
       count(DISTINCT nullif(tail_number, '')) AS aircraft
FROM ${timed_departures}
GROUP BY CUBE (airline, airport_origin_dk, year_month)
HAVING count(*) > 0
