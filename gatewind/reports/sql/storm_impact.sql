WITH storms AS (
    SELECT airport_dk,
           min(date_start) AS storm_start,
           nullif(arg_max(date_end, date_start), TIMESTAMP '3000-01-01') AS storm_end
    FROM (
        SELECT *, count(*) FILTER (snow + thunderstorm = 0) OVER (PARTITION BY airport_dk ORDER BY date_start) AS calms
        FROM ${weather_history}
    )
    WHERE snow + thunderstorm > 0
    GROUP BY airport_dk, calms
),
affected AS (
    SELECT storms.*,
           cancelled,
           if(cancelled = 0, dep_delay_minutes, NULL) AS delay,
           flight_dep_scheduled_ts < coalesce(storm_end, 'infinity') AS during
    FROM storms
    LEFT JOIN ${dds_flights_full} flight
        ON airport_origin_dk = airport_dk
        AND flight_dep_scheduled_ts >= storm_start
        AND flight_dep_scheduled_ts < coalesce(storm_end + INTERVAL 6 HOUR, 'infinity')
)
SELECT airport_dk, storm_start, storm_end,
       count(*) FILTER (during) AS flights,
       count(*) FILTER (during AND cancelled <> 0) AS cancelled_flights,
       avg(delay) FILTER (during) AS avg_delay,
       count(*) FILTER (NOT during) AS flights_after,
       avg(delay) FILTER (NOT during) AS avg_delay_after
FROM affected
GROUP BY ALL
