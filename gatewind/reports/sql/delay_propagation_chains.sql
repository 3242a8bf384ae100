WITH linked AS (
    SELECT *,
           row_number() OVER rotation AS place,
           dep_delay_min >= 15 AND lag(dep_delay_min) OVER rotation >= 15
               AND lag(airport_destination_dk) OVER rotation = airport_origin_dk
               AND lag(flight_scheduled_ts) OVER rotation + INTERVAL 12 HOUR >= flight_scheduled_ts AS follows
    FROM mart_departures
    WHERE cancelled = 0 AND tail_number <> ''
    WINDOW rotation AS (
        PARTITION BY tail_number
        ORDER BY flight_scheduled_ts, flight_number, airport_origin_dk, airport_destination_dk
    )
),
numbered AS (
    SELECT *, count(*) FILTER (follows IS NOT TRUE) OVER (PARTITION BY tail_number ORDER BY place) AS run
    FROM linked
)
SELECT flight_scheduled_ts, flight_number, airport_origin_dk, airport_destination_dk,
       tail_number, weather_type_dk,
       count(*) OVER whole AS chain_flights,
       dep_delay_min AS first_delay,
       (sum(dep_delay_min) OVER whole - dep_delay_min)::BIGINT AS knock_on_minutes,
       max(flight_scheduled_ts) OVER whole AS last_scheduled_ts
FROM numbered
WINDOW whole AS (PARTITION BY tail_number, run)
QUALIFY follows IS NOT TRUE AND chain_flights > 1
