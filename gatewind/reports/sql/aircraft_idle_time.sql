WITH turns AS (
    SELECT *,
           lag(airport_destination_dk) OVER rotation AS landed_at,
           date_diff('microsecond', lag(flight_actual_time + to_minutes(air_time)) OVER rotation, flight_actual_time)
               / 60000000 AS idle
    FROM ${timed_departures}
    WHERE cancelled = 0 AND flight_actual_time IS NOT NULL AND tail_number <> ''
    WINDOW rotation AS (
        PARTITION BY tail_number
        ORDER BY flight_actual_time, flight_scheduled_ts, flight_number, airport_origin_dk, airport_destination_dk
    )
)
SELECT airline,
       year_month,
       count(*) AS spells,
       count(DISTINCT tail_number) AS aircraft,
       sum(idle) AS idle_minutes,
       avg(idle) AS avg_idle_minutes,
       max(idle) AS max_idle_minutes
FROM turns
WHERE landed_at = airport_origin_dk AND idle >= 0
GROUP BY ALL
